"""Connected components of a link table, as rounds of joins; no links or labels leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    Each round hangs every node's neighbours under the smallest of them, first the larger ones and
    then the smaller ones, until nothing moves.  Links that join roots of an earlier result to its
    nodes take few rounds.  A round is written below ``folder`` and read again, so that a lost
    executor costs one round at most.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
    spark = links.sparkSession
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    before, done = state(pairs), 0
    while True:
        both = pairs.union(pairs.select("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("least"))
        larger = (both.join(least, "node").where("parent > node")
                      .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")).distinct())
        least = larger.groupBy("node").agg(F.min("parent").alias("least"))
        joined = larger.join(least, "node")
        pairs = (joined.select("node", F.col("least").alias("parent"))
                       .union(joined.where("parent != least").select("parent", "least")).distinct())
        path = f"{folder}/round-{done}"
        pairs.write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        after = state(pairs)
        if after == before:
            break
        before, done = after, done + 1
    roots = pairs.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
    return pairs.select("node", F.col("parent").alias("root")).union(roots)
