"""Linking restaurants that share a phone or an address, transitively.

Restaurants sharing a value are linked to that value's smallest restaurant
id (a star), never pairwise, so a phone shared by many restaurants adds
one edge per member rather than one per pair. Components are then found by
iterative minimum-label propagation with pointer jumping: each round every
restaurant takes the smallest label among itself and its neighbours, then
the label of its label. The edge list is stored once and the labels every
round (below the shared folder named by ``spark.checkpoint.dir``), so each
round's plan starts from stored data; the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.functions import strip
from gradeline.sources.tables import WorkTables


def address_key(building: Column, street: Column, zipcode: Column) -> Column:
    """Building, street and zip code stripped, upper-cased and with
    whitespace runs collapsed; null unless all three are present."""
    def norm(c: Column) -> Column:
        return F.regexp_replace(F.upper(strip(c)), r"(?U)\s+", " ")
    parts = [norm(building), norm(street), norm(zipcode)]
    return F.when(building.isNotNull() & street.isNotNull() & zipcode.isNotNull(), F.struct(*parts))


def star_edges(restaurants: DataFrame, node: str, link_values: dict[str, Column]) -> DataFrame:
    """Edges (src, dst) joining each member of a shared value to the value's
    smallest node, in both directions."""
    edges = None
    for name, value in link_values.items():
        members = restaurants.select(F.col(node).alias("src"), value.alias("_v")).where(F.col("_v").isNotNull())
        hubs = members.groupBy("_v").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        e = members.join(hubs.select("_v", "dst"), "_v").where(F.col("src") != F.col("dst")).select("src", "dst")
        edges = e if edges is None else edges.unionByName(e)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node on an edge, label = smallest node of its
    component. Intermediate labels are stored below the shared folder."""
    tables, turn = WorkTables(edges.sparkSession, "components"), 0
    edges = tables.store(edges, "edges")
    labels = tables.store(edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")),
                          "labels-0")
    while True:
        turn += 1
        via_edges = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                     .select(F.col("src").alias("node"), "label"))
        lowered = labels.unionByName(via_edges).groupBy("node").agg(F.min("label").alias("label"))
        hop = lowered.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        jumped = lowered.join(hop, "label").select("node", F.least("label", "_hop").alias("label"))
        new = tables.store(jumped, f"labels-{turn}")
        previous = labels.select("node", F.col("label").alias("_prev"))
        changed = new.join(previous, "node").where(F.col("label") != F.col("_prev")).limit(1).count()
        tables.drop(f"labels-{turn - 1}")
        labels = new
        if changed == 0:
            return labels


def linked_groups(restaurants: DataFrame) -> DataFrame:
    """Restaurants in a linked group of two or more: camis, group_id (the
    group's smallest camis) and group_size."""
    links = {
        "phone": F.col("phone"),
        "address": address_key(F.col("building"), F.col("street"), F.col("zipcode")),
    }
    nodes = (restaurants.where(F.col("camis").isNotNull())
             .select("camis", "phone", "building", "street", "zipcode"))
    nodes = WorkTables(nodes.sparkSession, "links").store(nodes, "nodes")
    edges = star_edges(nodes, "camis", links)
    comps = connected_components(edges)
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "label")
            .select(F.col("node").alias("camis"), F.col("label").alias("group_id"), "group_size"))
