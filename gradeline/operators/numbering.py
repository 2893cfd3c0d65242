"""Dense 1, 2, 3... numbering of rows in a total order, without one task.

A window ordered over the whole table (``row_number() OVER (ORDER BY x)``)
moves every row into a single task. Here rows are range-partitioned on the
order instead, numbered within each range, and shifted by the number of
rows in all earlier ranges. Only one small row per range (its size) is
combined across ranges, and that table is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables


def number_rows(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint, from 1) numbering ``df`` in ``order``; the order
    must be total (no ties) for the numbers to be deterministic."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range").orderBy(*order)
    # Stored once, so the range assignment read by both branches below is the same.
    local = WorkTables(spark, "numbering").store(ranged.withColumn("_local", F.row_number().over(within)), "numbered")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
               .withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))))
    numbered = local.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_offset")
