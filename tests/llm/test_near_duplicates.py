"""Near-duplicate groups against comparing all pairs, on made-up texts."""

import random
import re

from onramp.llm.components import connected_components
from onramp.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, sketch string, component string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return label


def test_matches_all_pairs(spark):
    draw = random.Random(11)
    word = [f"w{i}" for i in range(4000)]
    phrase = draw.choices(word, k=60)
    texts, n = {}, 0
    # Copies with a few changed words around originals of many lengths, and a phrase that many unrelated texts share.
    for length in (3, 5, 20, 80, 90, 130, 200, 700, 150, 150):
        original = draw.choices(word, k=length)
        for _ in range(25):
            copy = list(original)
            for _ in range(draw.choice([0, 1, 2, 5])):
                copy[draw.randrange(length)] = draw.choice(word)
            texts[n] = draw.choice([" ", "\n"]).join(copy)
            n += 1
    for _ in range(60):
        at = draw.randrange(40)
        own = draw.choices(word, k=draw.choice([10, 25, 60, 200]))
        texts[n] = " ".join([*own[:at], *phrase, *own[at:]])
        n += 1
    texts |= {n: "", n + 1: None, n + 2: " \t", n + 3: "ÉA b", n + 4: "Éa B", n + 5: "éa b"}
    docs = spark.createDataFrame([*((i, t, "x", "y") for i, t in texts.items()), (None, texts[0], "x", "y"), (3, texts[3], "x", "y")], SCHEMA)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: r.component_id for r in rows} == groups(texts) | {None: None}
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in rows if r.doc_id is not None)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows if r.doc_id is not None)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 200)] + [(300, 300), (None, 5), (150, 99)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 99 for i in range(99, 200)}
