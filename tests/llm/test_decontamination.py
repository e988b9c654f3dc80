"""Benchmark passages against comparing all windows, on made-up texts."""

import random
import re

from onramp.llm.decontamination import contamination

DOCS, ITEMS = "doc_id long, text string, words string, item_id string", "item_id long, text string, doc_id long"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple[int, int, list[str]]:
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        own = words(item)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names |= {str(name)} - {"None"}
    return len(doc), len(hit), sorted(names)


def test_matches_all_windows(spark):
    draw = random.Random(2)
    few = [f"W{i}" for i in range(4)] + ["Éa", "ÉA"]
    items = [(i, " ".join(draw.choices(few, k=draw.choice([1, 3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(3, "other text of the same item"), (None, "an item without a name"), (50, None), (51, " .,"), (52, items[0][1])]
    texts = {i: draw.choice([" ", ", ", "\n"]).join(draw.choices(few, k=draw.choice([2, 30, 80]))) for i in range(60)}
    texts |= {i: f"{texts[i]} {draw.choice(items)[1]}. {texts[i]}" for i in range(30)}
    texts |= {90: None, 91: "", 92: "an item without a name"}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], DOCS)
    found = contamination(docs, spark.createDataFrame([(*i, 1) for i in items], ITEMS))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    assert got == {i: expected(t, items) for i, t in texts.items()}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x", "y")], DOCS), spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.n_hit) for r in contamination(docs, items).collect()] == [(2, 0)]
    assert contamination(docs.limit(0), items).count() == 0


def test_long_texts_repeated_rows_and_short_items(spark):
    # Made-up: the passages stand at both ends of a text of 200,000 words, which is there twice.
    item = "one two three four five six seven eight nine ten eleven"
    text = f"{item} {'filler text ' * 100_000} {item[8:]} end"
    items = spark.createDataFrame([(7, item, 1), (8, "End!", 1), (8, "never there", 1)], ITEMS)
    docs = spark.createDataFrame([(1, text, "x", "y")] * 2 + [(1, "the end", "x", "y"), (None, item, "x", "y")], DOCS)
    got = sorted((r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, items).collect())
    assert got == [(2, 1, ["8"]), (11, 11, ["7"]), (200_021, 12, ["7", "8"])]
