"""Token alignment against the tokenizers library and plain loops, on made-up texts."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

from onramp.llm.perfect_hash import PerfectHash
from onramp.llm.token_alignment import aligned_tokens, b_ranges, byte_letters, packed, unpacked

TEXTS = [
    # Made up for the test.
    "The quick brown fox  jumps over\n\n the lazy dog; it's 12345 km away.\r\n",
    "Straße, naïve café — größer ﬁne",
    "漢字かな交じり文 と　空白",
    "",
    None,
    " leading and trailing  ",
    "a <|endoftext|> in the text, </s> <s> <0x41>",
    "changed ▁ by the vocabulary",
    "\x00\t\x1c 🙂🙂 é",
    "The quick brown fox  jumps over\n\n the lazy dog; it's 12345 km away.\r\n",
    "unbroken" * 5000,
]


def vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def expected() -> list[tuple]:
    a_library = tokenizers.Tokenizer.from_str(vocabulary("byte_bpe_50k.json").decode())
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary("piece_bpe_32k.model"))
    letters, docs = byte_letters(), []
    for text in TEXTS:
        a = [(i, bytes(letters[c] for c in a_library.id_to_token(i))) for i in a_library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in b_library.encode(text or ""):
            piece = b_library.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_library.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            a = b = []
        links, groups, i, j, a_end, b_end, group = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            # The side that is behind goes on; the two tokens on top then overlap.
            if a_end == b_end:
                a_end, b_end = a_end + len(a[i][1]), b_end + len(b[j][1])
                group[0].append(a[i][0])
                group[1].append(b[j][0])
                i, j = i + 1, j + 1
            elif a_end < b_end:
                a_end += len(a[i][1])
                group[0].append(a[i][0])
                i += 1
            else:
                b_end += len(b[j][1])
                group[1].append(b[j][0])
                j += 1
            links.append((a[i - 1][0], b[j - 1][0]))
            if a_end == b_end:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        docs.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in docs for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [
        (n, a, b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for n, (a, b, groups, links) in enumerate(docs)
    ]


@pytest.mark.parametrize("limit", [4_000_000, 40])
def test_equals_plain_loops(spark, limit):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, pair string")
    found = aligned_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), limit)
    rows = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == expected()


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0


def test_perfect_hash_numbers_each_key_once():
    for size in (0, 1, 2, 1000, 100_000):
        keys = np.unique(np.random.default_rng(size).integers(-(1 << 62), 1 << 62, size))
        number = PerfectHash(keys)
        assert sorted(number(keys).tolist()) == list(range(len(keys)))


def test_ranges_hold_no_more_than_the_limit():
    assert b_ranges({1: 3, 2: 3, 5: 9, 6: 1}, 6) == [(1, 2), (5, 5), (6, 6)]


@pytest.mark.parametrize(("count", "width"), [(50_000, 2), (100_000, 4)])
def test_packed_ids_take_few_bytes_and_come_back(count, width):
    docs = [np.array(ids, np.int32) for ids in ([7, count - 1], [], [0, 300, 5])]
    column = packed(docs, count)
    assert [len(one) for one in column.to_pylist()] == [2 * width, 0, 3 * width]
    ids, firsts = unpacked(column, count)
    assert (ids.tolist(), firsts.tolist()) == ([7, count - 1, 0, 300, 5], [0, 2, 2, 5])
    ids, firsts = unpacked(column.slice(1, 1), count)
    assert (ids.tolist(), firsts.tolist()) == ([], [0, 0])
