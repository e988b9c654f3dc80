"""Repeated passages in made-up texts."""

import random

from onramp.llm.repeated_passages import repeated_passages, without_passages

SCHEMA = "doc_id long, text string, start string"
PASSAGE = " ".join(f"Sentence {n} of the notice speaks about item{n} and rule{n}." for n in range(6))


def test_later_occurrence_goes_with_its_place(spark):
    texts = {
        1: f"Some opening words here {PASSAGE} and an end",
        2: f"Another start | é | {PASSAGE.upper()}\nMore follows here that nobody else has written.",
        3: "Sentence 1 of the notice speaks about item1 and rule1. The rest is new and stands only here in this text.",
        4: "The " * 500,
        5: "The " * 400,
        6: None,
        7: "",
    }
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), (None, PASSAGE, "x")], SCHEMA)
    found = repeated_passages(docs)
    row, loop = sorted(found.collect(), key=lambda r: r.doc_id)
    # A word repeated in a row stays in document 4, but document 5 repeats document 4.
    assert (loop.doc_id, loop.first_doc_id, loop.n_words, loop.start) == (5, 4, 400, 0)
    # The first sentence has other words before it, so some of its first words may be left.
    repeat = texts[2][row.start : row.end]
    assert (row.doc_id, row.first_doc_id, row.n_words) == (2, 1, len(repeat.split()))
    assert PASSAGE.upper().endswith(repeat) and row.n_words >= 50
    left = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert left == texts | {2: texts[2].replace(repeat, ""), 5: " ", None: PASSAGE}


def test_copies_keep_one(spark):
    docs = spark.createDataFrame([(i, PASSAGE, "x") for i in range(50)], SCHEMA)
    assert sorted(r.doc_id for r in repeated_passages(docs).collect()) == list(range(1, 50))
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_without_sentence_ends_are_found(spark):
    rng = random.Random(3)

    def prose(words: int) -> str:
        return " ".join(rng.choice("abcdefghij") * rng.randint(1, 9) + rng.choice(["", "", "", ","]) for _ in range(words))

    shared = [prose(60) for _ in range(40)]
    docs = [(i, f"{prose(rng.randint(0, 40))} {shared[i % 40]} {prose(30)}", "x") for i in range(80)]
    clean = [(100 + i, prose(150), "x") for i in range(40)]
    found = {r.doc_id for r in repeated_passages(spark.createDataFrame(docs + clean, SCHEMA)).collect()}
    assert found == set(range(40, 80))


def test_passages_without_punctuation_are_found_at_any_offset(spark):
    rng = random.Random(5)

    def prose(words: int, lines: int = 1000) -> str:
        return "".join("".join(rng.choices("abcdefghij", k=6)) + ("\n" if i % lines == lines - 1 else " ") for i in range(words))

    shared = [prose(60) for _ in range(20)]
    docs = [(i, prose(7), shared[i]) for i in range(20)] + [(20 + i, prose(8 + i), shared[i]) for i in range(20)]
    # The same words in lines of another length.
    docs += [(40 + i, prose(3), "\n".join(shared[i].rsplit(" ", i + 2))) for i in range(20)]
    # A list in lines of three words, and an invented text in a script without spaces.
    entries, signs = prose(90, 3), "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(80))
    docs += [(60, "", entries), (61, "", entries), (62, "", signs), (63, prose(5), signs)]
    texts = {i: start + text + prose(9) for i, start, text in docs}
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)).collect()}
    assert sorted(found) == [*range(20, 60), 61, 63]
    for i, start, text in docs:
        if i in found:
            repeat = texts[i][found[i].start : found[i].end]
            assert repeat in start + text + " " and repeat in text
            assert found[i].n_words >= (len(text) if i == 63 else len(text.split())) - 30


def test_paragraph_repeated_within_its_document(spark):
    docs = spark.createDataFrame([(1, f"{PASSAGE}\nSomething else stands between the two of them.\n{PASSAGE}", "x")], SCHEMA)
    (row,) = repeated_passages(docs).collect()
    assert (row.doc_id, row.first_doc_id, row.n_words) == (1, 1, 60)


def test_of_a_line_repeated_in_a_row_only_the_first_stays(spark):
    line = "Read the notice on the door before you enter\n"
    docs = spark.createDataFrame([(1, "A new start. " + line * 12 + "The end.", "x"), (2, "no " * 60 + "yes " + "no " * 60, "x")], SCHEMA)
    left = {r.doc_id: r.text for r in without_passages(docs, repeated_passages(docs)).collect()}
    assert left == {1: f"A new start. {line}\nThe end.", 2: "no " * 60 + "yes " + "no " * 60}


def test_lines_and_paragraphs_of_any_length_equal_a_plain_search(spark):
    rng = random.Random(9)
    lines = [" ".join(rng.sample("ash birch cedar elm fir larch oak pine yew".split(), rng.randint(1, 5))) for _ in range(60)]
    # Made-up texts, too short for runs of words to play a part.
    texts = {i: rng.choice(["\n", "\n\n", " \n"]).join(rng.choice([str.upper, str])(rng.choice(lines)) for _ in range(rng.randint(1, 4))) for i in range(80)}
    seen, expected = set(), {}
    for i, text in texts.items():
        left = []
        for line in filter(str.strip, text.split("\n")):
            words = " ".join(line.lower().split())
            left += [] if words in seen else line.split()
            seen.add(words)
        expected[i] = left
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(5)
    found = repeated_passages(docs)
    assert {r.doc_id: r.text.split() for r in without_passages(docs, found).collect()} == expected
    assert found.where("n_words = 1").count() > 0


def test_a_sixteen_word_line_is_found_by_the_production_rule(spark):
    line = "All sixteen words of this made up line stand together here in each of the five"
    docs = spark.createDataFrame([(i, f"Start {i} of it\n{line}\nshared words\n{i} ends", "x") for i in range(5)], SCHEMA)
    assert {(r.doc_id, r.n_words) for r in repeated_passages(docs, line_words=16).collect()} == {(i, 16) for i in range(1, 5)}
