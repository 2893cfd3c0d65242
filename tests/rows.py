"""Build small raw citation tables for tests."""

from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

from gradeline.operators.cleaning import COMPUTED_REGION_COLUMNS
from gradeline.sources.feed import FEED_FIELDS

RAW_SCHEMA = StructType(
    [StructField("row_id", LongType(), False)]
    + [StructField(c, StringType(), True) for c in FEED_FIELDS if c != "location"]
    + [StructField("location", StructType([StructField("type", StringType()),
                                           StructField("coordinates", ArrayType(DoubleType()))]), True)]
    + [StructField(c, StringType(), True) for c in COMPUTED_REGION_COLUMNS]
)


def raw_table(spark, rows):
    """``rows`` are dicts of raw column -> text; missing columns are null."""
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)
