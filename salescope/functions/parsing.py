"""Parsing of the raw text columns of exported sales lines.

Everything here is a plain Column expression, so it stays inside whole-stage
code generation and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-time texts: ISO date and time, or a day-first date (midnight).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DAY_FIRST_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
# A plain decimal: optional minus, digits, optional point and up to two decimals.
PLAIN_DECIMAL = r"^-?\d+(\.\d{0,2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_time(c: str | Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy``.

    Anything else, including impossible calendar dates such as 31/02/2023,
    gives null.
    """
    text = _col(c)
    day_first_as_iso = F.regexp_replace(text, DAY_FIRST_DATE, "$3-$2-$1")
    return (
        F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp_ntz"))
        .when(text.rlike(DAY_FIRST_DATE), day_first_as_iso.try_cast("timestamp_ntz"))
    )


def strip_white_space(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_plain_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal from text such as ``-12.5``; junk (``abc``, ``1.234,50``) gives null."""
    text = strip_white_space(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def parse_plain_double(c: str | Column) -> Column:
    """Double read by the same rule as :func:`parse_plain_decimal`."""
    text = strip_white_space(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
