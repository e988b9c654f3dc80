"""The filter audit against plain loops over all orders, on made-up rows."""

import re
from itertools import permutations

import pytest

from onramp.llm.filter_audit import filter_audit

LONG = " ".join(f"word{i}" for i in range(230))
DOCS = [
    # Made up for the test: (doc_id, lang, text).
    (1, "en", LONG),
    (2, "en", LONG),
    (2, "en", LONG),
    (3, "de", LONG),
    (None, "de", LONG),
    (4, "en", "short"),
    (5, None, "short"),
    (5, "en", "short"),
    (6, "", None),
    (7, "en", ""),
    (8, "en", "SHOUTING " * 250),
    (9, "de", "same " * 250),
    (10, "de", LONG + " 100%"),
    (11, "fr", "\x0b\x0c \t" + LONG.replace(" ", " \n") + "\r\n"),
    (12, "fr", "ß" * 97 + "ABC"),
    (13, "fr", "ß" * 96 + "ABCD"),
    (0, "fr", LONG + " 100%"),
    (14, "en", "long " * 100_000 + "#"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (4, 0, 1), (8, 1, None), (9, None, 1), (99, 1, 1), (None, 1, 1)]


def failures(doc_id, text) -> str:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = [d for d, _, t in DOCS if d is not None and doc_id is not None and d < doc_id and (t or "") == text]
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": bool(smaller),
    }
    return "".join(k for k, fails in tests.items() if fails)


def expected() -> set[tuple]:
    good = {d for d, q, _ in LABELS if q == 1 and d is not None}
    toxic = {d for d, _, t in LABELS if t == 1 and d is not None}
    rows, shapley = [], {}
    for part in {lang or "" for _, lang, _ in DOCS}:
        docs = [(d, failures(d, t)) for d, lang, t in DOCS if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                removed = [(d, f) for d, f in left if letter in f]
                left = [(d, f) for d, f in left if letter not in f]
                failing = sum(letter in f for _, f in docs)
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
                lost = [sum(d in marked for d, _ in removed) for marked in (good, toxic)]
                rows.append((part, order, step, len(left), len(removed), failing - len(removed), sum(f == letter for _, f in docs), *lost))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*d, 5) for d in DOCS], "doc_id long, lang string, text string, failed int")
    return docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_equals_plain_loops(tables):
    rows = [tuple(r) for r in filter_audit(*tables).collect()]
    assert len(rows) == 4 * 120 * 5 and set(rows) == expected()


def test_no_documents_no_parts(tables):
    docs, labels = tables
    assert filter_audit(docs.limit(0), labels).count() == 0


def test_without_labels_nothing_is_lost(tables):
    docs, labels = tables
    assert filter_audit(docs, labels.limit(0)).where("good_lost + toxic_lost > 0 or removed + redundant < unique_fails").count() == 0
