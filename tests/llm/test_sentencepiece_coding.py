"""SentencePiece coding against the library."""

import os
import random
from pathlib import Path

from onramp.llm.sentencepiece_coding import Encoder, encode_and_decode

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
PARTS = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "é", "▁", "\0", "\t", "😀", "中", "<s>", "<0x0A>", "1999", "ſ", "﻿"]


def test_ids_are_those_of_the_library():
    encoder, draw = Encoder(MODEL), random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(4000)]
    texts += ["a" * 3000, " " * 300, "ab" * 2000, "x" * 41, "", " ", "\n"]
    assert [encoder.encode(t) for t in texts] == encoder.library.encode(texts)
    encoder.check()


def test_remembered_words_stay_short():
    encoder, draw = Encoder(MODEL), random.Random(6)
    for _ in range(200):
        text = "".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(2000))
        assert encoder.encode(text + " end") == encoder.library.encode(text + " end")
        encoder.check()
    assert sum(map(len, encoder.words)) < 100 and not encoder.words.fresh


def test_round_trip(spark):
    texts = {1: "Two  blanks,\nlines and ünïcode 中文. ", 2: "", 3: None}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
    assert {r.doc_id: r.decoded for r in encode_and_decode(docs, MODEL).collect()} == texts | {3: ""}
