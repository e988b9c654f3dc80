"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.sources.writers import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder and read back: the plan starts anew
    there, no later step repeats the work, and a lost executor loses nothing."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of `links(a, b)`; component is the smallest id reachable.

    Alternates two steps until the links form stars around their smallest
    member: every node hands its larger neighbours, then its smaller ones, to
    the smallest node next to it. Each round keeps at most as many links as it
    was given, so memory stays linear, and the number of rounds grows with the
    logarithm of the longest chain. Links with a null end or equal ends are ignored.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        pairs = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        nearest = pairs.groupBy("u").agg(F.min("v").alias("m"))
        handed = pairs.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(handed.union(nearest.select("u", F.col("m").alias("v"))).distinct(), "components")
        sums = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sums == state:
            break
        state = sums
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
