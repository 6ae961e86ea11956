"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pagewise.session import scratch_path


#: Spark's setting that removes the shuffle files of a finished write. What is stored is read from its files from then on.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, so that lost executors cost no rework."""
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node that can be reached) for each node of ``edges`` (a, b; never null).

    In each pass every node looks at its own label and those of its neighbours, and passes the smallest on to the node that
    its label names and to itself. Long chains shrink to stars in a few passes. Passes end when no label changes.
    """
    links = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "links")
    while True:
        # every node is tied to the smallest of its neighbourhood, first with the larger neighbours, then the smaller ones
        for larger in (True, False):
            own, other = ("node", "near")
            both = links.select(F.col("a").alias(own), F.col("b").alias(other)).union(
                links.select(F.col("b").alias(own), F.col("a").alias(other)))
            smaller = both.where("near < node")
            least = (both if larger else smaller).groupBy("node").agg(F.min("near").alias("least"))
            least = least.select("node", F.least("node", "least").alias("least"))
            moved = both.where("near > node") if larger else smaller
            tied = moved.join(least, "node").select(F.col("least").alias("a"), F.col("near").alias("b"))
            if not larger:
                tied = tied.union(least.select(F.col("least").alias("a"), F.col("node").alias("b")))
            after = tied.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            if larger:
                links = after
        after = stored(after, "links")
        # in a graph of stars no smaller end of a link is the larger end of another, and each larger end has one link
        ends = after.groupBy("b").agg(F.count(F.lit(1)).alias("links")).alias("ends")
        open_ = ends.where("links > 1").limit(1).count() or after.join(ends, F.col("a") == F.col("ends.b"), "left_semi") \
            .limit(1).count()
        links = after
        if not open_:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
