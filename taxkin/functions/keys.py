"""Household, person and tax-unit keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_key(k: int, x: Column) -> Column:
    """Tax-unit key SERIAL*100000 + k*10000 + FAMUNIT*100 + x, as a long.

    The arithmetic form of the zero-padded digit string SERIAL | k | FAMUNIT | x; it is
    unique while FAMUNIT and x stay within 0..99.
    """
    return (
        F.col("SERIAL").cast("long") * F.lit(100000)
        + F.lit(k * 10000)
        + F.col("FAMUNIT").cast("long") * F.lit(100)
        + x.cast("long")
    )


def serial_suffix(serial: Column, length: int = 7) -> Column:
    """Last ``length`` characters of a serial (the whole string when shorter)."""
    return F.right(serial, F.lit(length))


def census_serial_number(serialno: Column) -> Column:
    """The extract's CBSERIAL for a census SERIALNO such as ``2018HU0012345``.

    Year (first four characters) * 10^9 plus the last seven digits, which is what the
    extract stores for a housing unit.  Malformed serials give null.
    """
    year = F.substring(serialno, 1, 4).try_cast("long")
    digits = F.right(serialno, F.lit(7)).try_cast("long")
    return year * F.lit(1_000_000_000) + digits
