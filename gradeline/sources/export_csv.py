"""CSV downloads of the source, delivered as text chunks.

The chunks of one file, in ``chunk_no`` order, concatenate to a CSV file, and
every chunk holds whole records (chunk 0 starts with the header). Each chunk
is therefore parsed on its own by the executors; record numbers are placed
with a running count over one small row per chunk, and fields are matched to
the file's header by name, so the columns of different files may come in any
order. A large file is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gradeline.functions import WHITESPACE_CLASS, na_to_null
from gradeline.sources.tables import WorkTables

# Normalised export columns, in output order.
EXPORT_COLUMNS = (
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
    "inspection_date", "action", "violation_code", "violation_description", "critical_flag", "score",
    "grade", "grade_date", "record_date", "inspection_type", "latitude", "longitude", "community_board",
    "council_district", "census_tract", "bin", "bbl", "nta", "location_point",
)


def _csv_records_udf():
    """A vectorised UDF splitting CSV text into records of fields.

    Python's csv module handles quoted commas, doubled quotes, quoted line
    breaks and both LF and CRLF endings; blank lines are not records.
    """

    @F.pandas_udf(ArrayType(ArrayType(StringType())))
    def csv_records(texts: pd.Series) -> pd.Series:
        import csv
        import io

        csv.field_size_limit(2**31 - 1)
        return texts.map(lambda t: [r for r in csv.reader(io.StringIO(t, newline="")) if r])

    return csv_records


def normalised_header(c: Column) -> Column:
    """Normalise header names in the JVM: strip, lower-case, whitespace runs
    to '_', then drop characters outside a-z, 0-9 and '_'."""
    def one(h: Column) -> Column:
        stripped = F.regexp_replace(h, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
        return F.regexp_replace(F.regexp_replace(F.lower(stripped), r"(?U)\s+", "_"), "[^a-z0-9_]", "")
    return F.transform(c, one)


def parse_export_chunks(chunks: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """One row per data record: file_name, line_no (1-based record number
    after the header) and the named fields as text, NA tokens as null."""
    # Parsed once and stored: the Python parser runs a single time per chunk.
    parsed = WorkTables(chunks.sparkSession, "export").store(
        chunks.select("file_name", "chunk_no", _csv_records_udf()("content").alias("_records")), "parsed_chunks")
    header_first = F.col("chunk_no") == 0
    data_count = F.size("_records") - F.when(header_first, 1).otherwise(0)
    # Record numbers: a running count over narrow (file, chunk, count) rows.
    per_file = Window.partitionBy("file_name").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parsed.select("file_name", "chunk_no", data_count.alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0))).drop("_n"))
    headers = (parsed.where(header_first)
               .select("file_name", normalised_header(F.col("_records")[0]).alias("_header")))
    records = (parsed.select("file_name", "chunk_no", F.posexplode("_records").alias("_pos", "_fields"))
               .where((F.col("_pos") != 0) | (F.col("chunk_no") != 0))
               .join(offsets, ["file_name", "chunk_no"])
               .withColumn("line_no", (F.col("_before") + F.col("_pos")
                                       + F.when(F.col("chunk_no") == 0, 0).otherwise(1)).cast("bigint")))
    joined = records.join(headers, "file_name", "left")
    fields = [na_to_null(F.get(F.col("_fields"), F.array_position(F.col("_header"), c) - 1)).alias(c) for c in columns]
    return joined.select("file_name", "line_no", *fields)
