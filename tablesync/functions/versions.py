"""Row versions and their stored text form.

A source's row version is an 8-byte change counter. The hub stores the last
copied version as text: ``0x`` followed by 16 hexadecimal digits, read as an
unsigned number. Versions in Spark tables are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_MAX = (1 << 63) - 1


def parse_watermark(text: str | None) -> int | None:
    """The stored watermark text as an unsigned integer (NULL stays None)."""
    if text is None:
        return None
    value = text.strip()
    if value.lower().startswith("0x"):
        value = value[2:]
    if not value:
        return None
    return int(value, 16)


def format_watermark(version: int | None) -> str | None:
    """A version as ``0x`` and 16 upper-case hexadecimal digits."""
    if version is None:
        return None
    return "0x%016X" % (version & ((1 << 64) - 1))


def watermark_hex(version: Column) -> Column:
    """Column form of :func:`format_watermark` for a bigint version column."""
    return F.when(version.isNotNull(),
                  F.concat(F.lit("0x"), F.lpad(F.upper(F.hex(version)), 16, "0")))


def watermark_value(text: Column) -> Column:
    """Column form of :func:`parse_watermark`, as ``decimal(20,0)``.

    ``conv`` reads the digits as unsigned, so every 8-byte value fits.
    """
    digits = F.regexp_replace(F.trim(text), r"^0[xX]", "")
    return F.conv(digits, 16, 10).cast("decimal(20,0)")


def above(version: Column, low: int | None) -> Column:
    """``version > low`` in a form Parquet can push into the scan.

    ``low`` is an unsigned value; anything at or above 2**63 leaves no bigint
    version above it.
    """
    if low is None:
        return F.lit(True)
    if low > BIGINT_MAX:
        return F.lit(False)
    return version > F.lit(low)


def at_most(version: Column, high: int | None) -> Column:
    """``version <= high`` (no bound when ``high`` is None)."""
    if high is None:
        return F.lit(True)
    if high > BIGINT_MAX:
        return F.lit(True)
    return version <= F.lit(high)
