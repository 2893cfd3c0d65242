"""Lenient parsers for raw text columns.

Raw values arrive as text with mixed layouts and junk. These expressions
turn them into typed values and yield null for anything that does not read
cleanly, instead of failing the job (Spark's ANSI mode raises on bad casts).
They never depend on the session time zone: timestamps are zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeline.functions.text import strip

# yyyy-MM-dd, optionally followed by 'T' or a space and HH:mm[:ss[.fraction]].
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"
# M/d/yyyy with one- or two-digit month and day.
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
# An optionally signed run of digits.
PLAIN_INTEGER = r"^[+-]?\d+$"
# A plain decimal or exponent literal, optionally signed.
NUMBER_LITERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Largest magnitude a double may have and still convert to a bigint exactly.
_LONG_LIMIT = 9.2e18


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Parse stripped text as a zone-free timestamp.

    Accepts ISO dates with an optional time and US ``M/d/yyyy`` dates.
    Impossible dates (``2023-02-30``) and any other layout give null. A bare
    year, which Spark's cast would accept, is rejected by the pattern guard.
    """
    s = strip(_col(c))
    us = F.concat_ws(
        "-",
        F.regexp_extract(s, US_DATE, 3),
        F.lpad(F.regexp_extract(s, US_DATE, 1), 2, "0"),
        F.lpad(F.regexp_extract(s, US_DATE, 2), 2, "0"),
    )
    return (
        F.when(s.rlike(ISO_DATETIME), s.try_cast("timestamp_ntz"))
        .when(s.rlike(US_DATE), us.try_cast("timestamp_ntz"))
    )


def parse_integral(c: str | Column) -> Column:
    """Parse stripped text as a bigint when it is a number with an integral value.

    ``'12.0'`` gives 12 and ``'1e1'`` gives 10; ``'12.5'``, ``'abc'`` and
    ``'inf'`` give null.
    """
    s = strip(_col(c))
    d = F.when(s.rlike(NUMBER_LITERAL), s.try_cast("double"))
    integral = F.when((d == F.floor(d)) & (F.abs(d) <= F.lit(_LONG_LIMIT)), d.try_cast("bigint"))
    # Plain integers (the usual case) cast directly; only the rest need the literal check.
    return F.coalesce(F.when(s.rlike(PLAIN_INTEGER), s.try_cast("bigint")), integral)


def reads_as_zero(c: str | Column) -> Column:
    """True when the text reads as the number zero ('0', '0.0', '00', ' 0 ')."""
    s = strip(_col(c))
    return F.coalesce(F.when(s.rlike(NUMBER_LITERAL), s.try_cast("double") == 0), F.lit(False))
