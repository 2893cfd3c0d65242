"""The CSV raw layer and single-file CSV reports.

Raw values keep their padding and may hold commas, quotes and line breaks,
so the writer quotes every field, doubles embedded quotes and never trims;
the reader reads every column as text with multi-line records allowed.
Records that span lines keep a file from being split, so each task writes
part files of bounded length, and large layers stay parallel. They are
compressed, as text takes about ten times the room of the same rows in Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gradeline.functions.parse import NUMBER_LITERAL

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
    "compression": "gzip",
    "maxRecordsPerFile": "100000",
}


def to_text_columns(df: DataFrame) -> DataFrame:
    """Render nested values (structs, arrays, maps) as JSON text; keep the rest."""
    out = []
    for f in df.schema.fields:
        simple = f.dataType.typeName() not in ("struct", "array", "map")
        out.append(F.col(f.name) if simple else F.to_json(F.col(f.name)).alias(f.name))
    return df.select(out)


def write_raw_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as the CSV raw layer at ``path``, replacing earlier contents."""
    to_text_columns(df).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV raw layer with every listed column as text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema)
            .options(header="true", quote='"', escape='"', multiLine="true",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", mode="FAILFAST")
            .csv(path))


def plain_decimal(c: Column) -> Column:
    """Render a double as plain decimal text (no exponent), shortest form."""
    text = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(c.isNotNull(), text)


def write_report_csv(df: DataFrame, path: str) -> str:
    """Write a small ordered report as one CSV file with a header.

    Doubles are written as plain decimals. Rows are numbered in the report's
    order before one task gathers them, since partitions may reach it in any
    order. Reports are bounded by their top-k limits or by the number of
    groups they list.
    """
    cols = [plain_decimal(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in df.schema.fields]
    numbered = df.select(*cols, F.monotonically_increasing_id().alias("_place"))
    ordered = numbered.coalesce(1).sortWithinPartitions("_place").drop("_place")
    ordered.write.mode("overwrite").options(header="true", escape='"').csv(path)
    return path


_KINDS = ("bigint", "double", "boolean")
_INTEGER, _BOOLEAN = r"^[+-]?\d+$", "^(true|True|TRUE|false|False|FALSE)$"


def _typed(c: Column, kind: str) -> Column:
    """Text that reads as ``kind`` as its value. White space around numbers is ignored."""
    return (c if kind == "boolean" else F.trim(c, F.lit(" \t\n\x0b\f\r"))).try_cast(kind)


def _first_kind(c: Column) -> Column:
    """Place in ``_KINDS`` of the first type that a text reads as, or the number of types.

    Each test runs only where those before it failed: whole numbers are also
    doubles, and no number is a boolean.
    """
    bare = F.trim(c, F.lit(" \t\n\x0b\f\r"))
    return (F.when(c.isNull(), None)
            .when(bare.rlike(_INTEGER) & bare.try_cast("bigint").isNotNull(), 0)
            .when(bare.rlike(NUMBER_LITERAL) & bare.try_cast("double").isNotNull(), 1)
            .when(c.rlike(_BOOLEAN) & c.try_cast("boolean").isNotNull(), 2)
            .otherwise(len(_KINDS)))


def infer_types(df: DataFrame) -> DataFrame:
    """Give each text column the first type that all its non-null values read
    as: bigint, double, boolean, else text. A column without values becomes
    double. One aggregate over the data decides every column (a single small
    row reaches the driver) and one projection casts."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not text:
        return df
    kinds = df.select([_first_kind(F.col(c)).alias(f"_{i}") for i, c in enumerate(text)])
    ranges = kinds.agg(*[F.array(F.min(c), F.max(c)).alias(c) for c in kinds.columns]).first()
    found = {}
    for c, (least, most) in zip(text, ranges):
        if most is None or most < 2:
            found[c] = "bigint" if most == 0 else "double"
        elif least == most == 2:
            found[c] = "boolean"
    return df.select([_typed(F.col(c), found[c]).alias(c) if found.get(c) else F.col(c) for c in df.columns])


def read_raw_csv_inferred(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV raw layer with NA tokens as null and inferred column types."""
    from gradeline.operators.cleaning import apply_na_tokens

    return infer_types(apply_na_tokens(read_raw_csv(spark, path, columns)))


def restore_types(text: DataFrame, schema: StructType) -> DataFrame:
    """Cast text read back from the CSV layer to the types of ``schema``:
    nested values are parsed from their JSON text, other types are cast."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("struct", "array", "map"):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        elif f.dataType.typeName() != "string":
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(c)
    return text.select(cols)
