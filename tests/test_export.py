"""CSV download chunks parse to the same records as reading each whole file."""

import csv
import io
import os

import duckdb
import pytest

from gradeline.functions.text import NA_TOKENS, normalise_name
from gradeline.plans import export
from gradeline.sources.export_csv import parse_export_chunks


def _whole_file_parse(data_dir, columns):
    chunks = duckdb.sql(f"SELECT file_name, content FROM '{data_dir}/export_chunks.parquet' "
                        "ORDER BY file_name, chunk_no").fetchall()
    files = {}
    for name, content in chunks:
        files.setdefault(name, []).append(content)
    out = []
    for name, parts in files.items():
        records = [r for r in csv.reader(io.StringIO("".join(parts), newline="")) if r]
        header = [normalise_name(h) for h in records[0]]
        for line_no, record in enumerate(records[1:], 1):
            fields = dict(zip(header, record))
            out.append((name, line_no, *[None if fields.get(c) in NA_TOKENS else fields.get(c) for c in columns]))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_chunks_match_whole_files(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = export.export_csv_ingest(spark, data_dir)
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1]))
    assert got == _whole_file_parse(data_dir, df.columns[2:])


def test_quoted_fields_and_line_endings(spark):
    # Made-up CSV text for the test: a header split from its records, quoted
    # commas, doubled quotes, a quoted line break, CRLF endings and NA tokens.
    header = 'CAMIS,DBA,  Cuisine  Description ,Location Point\r\n'
    part1 = '1,"Joe\'s, ""Best""",Thai,N/A\r\n2,"two\nlines", Pizza ,\r\n'
    part2 = '3,NA,nan,POINT (1 2)\r\n'
    chunks = spark.createDataFrame(
        [(1, "f.csv", 0, header + part1), (2, "f.csv", 1, part2)],
        "chunk_id long, file_name string, chunk_no int, content string")
    rows = parse_export_chunks(chunks, ["camis", "dba", "cuisine_description", "location_point"]).orderBy("line_no")
    assert [tuple(r) for r in rows.collect()] == [
        ("f.csv", 1, "1", 'Joe\'s, "Best"', "Thai", None),
        ("f.csv", 2, "2", "two\nlines", " Pizza ", None),
        ("f.csv", 3, "3", None, None, "POINT (1 2)"),
    ]


def test_silver_from_export_keeps_first_copy(spark, small_dir):
    silver = export.silver_from_export(spark, small_dir)
    cols = [c for c in silver.columns if c not in ("file_name", "line_no")]
    assert silver.count() == silver.select(*cols).distinct().count()
    assert dict(silver.dtypes)["score"] == "bigint"
    assert dict(silver.dtypes)["inspection_date"] == "timestamp_ntz"


def test_report_file_keeps_the_order_of_its_partitions(spark, tmp_path):
    from gradeline.sources.csv_layer import write_report_csv

    ranked = spark.range(200).repartition(7).orderBy("id", ascending=False)
    path = write_report_csv(ranked, f"{tmp_path}/report.csv")
    (part,) = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, part)) as report:
        assert report.read().split() == ["id", *map(str, reversed(range(200)))]
