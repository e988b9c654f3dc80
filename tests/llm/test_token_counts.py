"""Edited token trees against encoding the edited text anew."""

import os
import random
from pathlib import Path

from onramp.llm.token_counts import TokenCounts, TokenTree, edited_token_counts, split

PARTS = ["a", "'", "re", "'s", " ", "  ", "\n", "\n\n", "12", "é", "word", "!?", "\t", "中文", "_", "😀", " the"]


def ranks() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def test_edits_give_the_counts_and_text_of_the_edited_text():
    counts, draw = TokenCounts(ranks()), random.Random(3)
    for _ in range(300):
        text = "".join(draw.choices(PARTS, k=draw.choice([0, 3, 40, 900])))
        tree = TokenTree(text, counts.__getitem__)
        assert tree.total == len(counts.encode(text))
        for _ in range(6):
            start, removed = draw.randint(0, len(text)), draw.choice([0, 0, 1, 2, 9, 300])
            inserted = "".join(draw.choices(PARTS, k=draw.choice([0, 1, 2, 150])))
            tree.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed :]
            assert tree.text() == text
            assert [p for leaf in tree.leaves for p in leaf] == split(text)
            assert tree.total == len(counts.encode(text))


def test_only_the_touched_region_is_encoded_again():
    tree = TokenTree("some plain words, " * 20000, TokenCounts(ranks()).__getitem__)
    before = tree.encoded
    tree.edit(170_000, 5, "other")
    assert tree.encoded - before < 20


def test_null_texts_and_edits(spark):
    rows = [(1, None, None), (2, "abc", None), (None, "a b", [(0, None, None), None, (99, 5, "!")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>")
    got = {r.doc_id: (r.n_tokens, r.n_tokens_edited) for r in edited_token_counts(docs, ranks()).collect()}
    assert got == {1: (0, 0), 2: (1, 1), None: (2, 3)}
