"""Connected components by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables



def component_roots(links: DataFrame, tables: WorkTables) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``, one row per undirected link.
    Returns ``node`` and ``root``. Each round takes the least root among a
    node's neighbours, then the root of that root, so chains shorten
    exponentially. Grouping combines before its shuffle, so a node with very
    many links is no burden to one task. The loop ends when no root changes.
    """
    both = tables.store(
        links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = tables.store(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")),
        "roots-0")
    level, turn = _level(roots), 0
    while True:
        turn += 1
        near = both.join(roots, both.b == roots.node).select(F.col("a").alias("node"), "root")
        nearest = roots.union(near).groupBy("node").agg(F.min("root").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = nearest.join(above, "root", "left").select(
            "node", F.least("root", "above").alias("root"))
        roots = tables.store(jumped, f"roots-{turn}")
        tables.drop(f"roots-{turn - 1}")
        now = _level(roots)
        if now == level:
            return roots
        level = now


def _level(roots: DataFrame):
    """Sum of all roots. Roots only ever fall, so an equal sum means no change."""
    return roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
