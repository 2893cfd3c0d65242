"""Text cleaning expressions.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that a CSV reader with default NA handling turns into missing
# values. Matching is exact: case-sensitive and without trimming.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters that Python's str.strip() removes: Unicode White_Space plus the
# four information separators U+001C..U+001F. Written with escapes that both
# Java regex (Spark) and RE2 (DuckDB) understand.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for Spark's set-based trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace, Unicode-aware.

    Plain ``trim`` removes only spaces; raw names arrive padded with tabs,
    newlines and no-break spaces, so the trim is given the whole set of
    whitespace characters (a set-based trim is several times cheaper than a
    regular expression).
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


_LITERALS: dict[tuple, list] = {}


def _literals(tokens) -> list:
    """Literal columns for ``tokens``, built once per token list and reused."""
    key = tuple(tokens)
    if key not in _LITERALS:
        _LITERALS[key] = [F.lit(t) for t in key]
    return _LITERALS[key]


def null_tokens(c: str | Column, tokens) -> Column:
    """Null out values that equal one of ``tokens`` exactly; keep others."""
    c = _col(c)
    return F.when(~c.isin(*_literals(tokens)), c)


def na_to_null(c: str | Column) -> Column:
    """Apply the NA-token rule: a value equal to one of NA_TOKENS becomes null."""
    return null_tokens(c, NA_TOKENS)


def title_words(c: str | Column) -> Column:
    """Capitalise every run of letters and lower-case the rest of the run.

    ``not-critical`` becomes ``Not-Critical``; Spark's ``initcap`` would give
    ``Not-critical`` because it only splits on spaces.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    # Text of ASCII letters and spaces only: initcap gives the same result, faster.
    return F.when(c.rlike("^[A-Za-z ]*$"), F.initcap(c)).when(c.isNotNull(), F.array_join(capitalised, ""))


_WS_RUN = re.compile(r"\s+")
_NOT_NAME = re.compile(r"[^a-z0-9_]")


def normalise_name(name: str) -> str:
    """Normalise a column header: strip, lower-case, whitespace runs to '_',
    then drop every character outside a-z, 0-9 and '_'."""
    out = name.strip().lower()
    out = _WS_RUN.sub("_", out)
    return _NOT_NAME.sub("", out)
