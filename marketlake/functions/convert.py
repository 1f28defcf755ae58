"""Text-to-number conversions and value formats used across the shop's tables."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An exported quantity converts when, without leading and trailing blanks, it is
# an optional sign followed by ASCII digits and fits a 32-bit int.
_INT_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def quantity_int(c: Column | str) -> Column:
    """Converted quantity, or NULL when the text is null or does not convert."""
    t = trim_blanks(c)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def quantity_rejected(c: Column | str) -> Column:
    """True for a present quantity text that does not convert to int."""
    return _col(c).isNotNull() & quantity_int(c).isNull()


def ipv4_to_number(host: Column | str) -> Column:
    """Unsigned 32-bit value of a dotted quad ``a.b.c.d``, else NULL.

    Each part must be 1 to 3 ASCII digits with a value of 0 to 255. Octets are
    widened to BIGINT before the arithmetic so the result never overflows.
    """
    h = _col(host)
    pattern = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
    parts = F.split(h, r"\.", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    ok = h.rlike(pattern)
    for o in octets:
        ok = ok & (o <= 255)
    value = (octets[0] * F.lit(16777216) + octets[1] * F.lit(65536)
             + octets[2] * F.lit(256) + octets[3])
    return F.when(ok, value)


def number_to_ipv4(n: Column | str) -> Column:
    """Dotted text of an unsigned 32-bit number."""
    v = _col(n).cast("bigint")
    parts = [F.shiftright(v, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.concat_ws(".", *parts)


def format_datetime(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def route_of(path: Column | str) -> Column:
    """A request path without its query string."""
    return F.substring_index(_col(path), "?", 1)
