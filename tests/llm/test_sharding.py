"""Laws of the byte shards."""

import random
import zlib

from onramp.llm.sharding import byte_shards

SCHEMA = "doc_id long, text string, shard string"


def test_shards_are_contiguous_and_nearly_equal(spark):
    draw = random.Random(5)
    texts = {i: draw.choice(["é", "ab", ""]) * draw.choice([0, 1, 30, 400]) for i in range(3000)}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, None, "x"), (7, texts[7], "x")]
    got = byte_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), 16).collect()
    assert len(got) == len(rows)
    assert all(r.text_crc32 == zlib.crc32((texts.get(r.doc_id) or "").encode()) for r in got)
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in ordered] == [None, *sorted([*texts, 7])]
    sizes = {}
    for shard in range(16):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        sizes[shard] = sum(r["size"] for r in own)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)


def test_empty_table(spark):
    assert byte_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
