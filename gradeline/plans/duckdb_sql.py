"""DuckDB SQL fragments for the SQL definitions that sit beside each job.

The fragments restate the cleaning rules in DuckDB's dialect (RE2 regexes,
``TRY_CAST``), so a job and its SQL definition are independent computations
of the same definition.
"""

from __future__ import annotations

from gradeline.functions.parse import ISO_DATETIME, NUMBER_LITERAL, PLAIN_INTEGER, US_DATE
from gradeline.functions.text import NA_TOKENS, WHITESPACE_CLASS


def sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def sql_list(values) -> str:
    return ", ".join(sql_text(v) for v in values)


def na(col: str) -> str:
    return f"CASE WHEN {col} IN ({sql_list(NA_TOKENS)}) THEN NULL ELSE {col} END"


def strip(expr: str) -> str:
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return f"regexp_replace({expr}, {sql_text(pattern)}, '', 'g')"


def null_if_in(expr: str, tokens) -> str:
    return f"CASE WHEN ({expr}) IN ({sql_list(tokens)}) THEN NULL ELSE ({expr}) END"


def timestamp(expr: str) -> str:
    s = strip(expr)
    iso = f"regexp_replace({s}, '(\\.[0-9]{{6}})[0-9]+$', '\\1')"
    us = (f"regexp_extract({s}, {sql_text(US_DATE)}, 3) || '-' || "
          f"lpad(regexp_extract({s}, {sql_text(US_DATE)}, 1), 2, '0') || '-' || "
          f"lpad(regexp_extract({s}, {sql_text(US_DATE)}, 2), 2, '0')")
    return (f"(CASE WHEN regexp_full_match({s}, {sql_text(ISO_DATETIME)}) THEN TRY_CAST({iso} AS TIMESTAMP) "
            f"WHEN regexp_full_match({s}, {sql_text(US_DATE)}) THEN TRY_CAST({us} AS TIMESTAMP) END)")


def integral(expr: str) -> str:
    s = strip(expr)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({s}, {sql_text(PLAIN_INTEGER)}) THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN regexp_full_match({s}, {sql_text(NUMBER_LITERAL)}) AND {d} = floor({d}) "
            f"AND abs({d}) <= 9.2e18 THEN CAST({d} AS BIGINT) END)")


def title_words(expr: str) -> str:
    return (f"(CASE WHEN ({expr}) IS NOT NULL THEN array_to_string(list_transform("
            f"regexp_extract_all({expr}, '(\\pL+|\\PL+)', 1), lambda x: upper(x[1]) || lower(x[2:])), '') END)")


def rounded(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


def pct(part: str, whole: str) -> str:
    return f"(CAST({part} AS DOUBLE) / ({whole}) * 100)"
