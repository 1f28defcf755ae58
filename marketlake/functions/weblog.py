"""The combined access-log grammar and the user-agent device rules, as column expressions.

A line is well formed when it reads
``host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "request" status bytes "referer" "agent"``
with single spaces, where quoted fields may hold backslash-escaped characters,
status is three digits or ``-``, bytes is digits or ``-``, the host is a dotted
IPv4 address, the time is a real instant and the request has at least two
space-separated tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# Java regex of the combined log format. Groups: 1 host, 2 ident, 3 user,
# 4 time, 5 request, 6 status, 7 bytes, 8 referer, 9 agent. A quoted field is
# written as an unrolled loop (plain characters, then an escaped character and
# plain characters again), which the regex engine scans without backtracking.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
COMBINED_LOG_REGEX = (
    r"^(\S+) (\S+) (\S+) \[([^\]]+)\] " + _QUOTED + r" (\d{3}|-) (\d+|-) "
    + _QUOTED + " " + _QUOTED + r"\z"
)
FIELD_GROUPS = {"host": 1, "ident": 2, "user": 3, "time": 4, "request": 5,
                "status": 6, "bytes": 7, "referer": 8, "agent": 9}

# Log times: day, English month abbreviation, year, time and a numeric offset.
MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
LOG_TIME_REGEX = (r"^[0-9]{2}/(" + MONTH_ABBREVIATIONS
                  + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"

# Device rules, checked in this order; the first match wins. Each is
# (match kind, case-sensitive pattern, is_mobile, brand, model).
DEVICE_RULES: list[tuple[str, str, bool, str, str]] = [
    ("contains", "iPad", False, "Apple", "iPad"),
    ("contains", "iPod", True, "Apple", "iPod"),
    ("contains", "iPhone", True, "Apple", "iPhone"),
    ("regex", "Android.*Mobile", True, "Generic", "Smartphone"),
    ("contains", "Android", False, "Generic", "Tablet"),
    ("contains", "Macintosh", False, "Apple", "Mac"),
]

# Quarantine reasons in the order they are checked.
REASONS = ["layout", "host", "time", "request"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def layout_ok(line: Column | str) -> Column:
    return _col(line).rlike(COMBINED_LOG_REGEX)


def dash_null(c: Column) -> Column:
    """``-`` stands for a missing field."""
    return F.when(c != F.lit("-"), c)


def log_timestamp(text: Column | str) -> Column:
    """Instant of a log time ``dd/Mon/yyyy:HH:mm:ss +hhmm``; NULL when not a real time."""
    t = _col(text)
    return F.when(t.rlike(LOG_TIME_REGEX), F.try_to_timestamp(t, F.lit(LOG_TIME_PATTERN)))


def request_token_count(request: Column | str) -> Column:
    return F.size(F.split(_col(request), " ", -1))


def request_token(request: Column | str, position: int) -> Column:
    """The n-th (1-based) space-separated token of the request, NULL when absent."""
    tokens = F.split(_col(request), " ", -1)
    return F.get(tokens, position - 1)


def device_rule_index(agent: Column | str) -> Column:
    """0-based index of the first matching device rule, ``len(DEVICE_RULES)`` for none."""
    a = _col(agent)
    index = None
    for i, (kind, pattern, _mobile, _brand, _model) in enumerate(DEVICE_RULES):
        hit = a.contains(pattern) if kind == "contains" else a.rlike(pattern)
        index = F.when(hit, F.lit(i)) if index is None else index.when(hit, F.lit(i))
    return index.otherwise(F.lit(len(DEVICE_RULES)))


def _rule_value(index: Column, position: int, default):
    values = [rule[position] for rule in DEVICE_RULES] + [default]
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def device_parts(agent: Column | str) -> tuple[Column, Column, Column]:
    """(is_mobile, brand, model) of a user agent by the first matching rule."""
    index = device_rule_index(agent)
    return (_rule_value(index, 2, False),
            _rule_value(index, 3, None).cast("string"),
            _rule_value(index, 4, None).cast("string"))


def device_label(is_mobile: Column, brand: Column, model: Column) -> Column:
    """``MOBILE`` or ``PC``, then brand and model when present and non-empty."""
    kind = F.when(is_mobile, F.lit("MOBILE")).otherwise(F.lit("PC"))
    return F.concat_ws(" ", kind, F.nullif(brand, F.lit("")), F.nullif(model, F.lit("")))


def device_id(agent: Column | str) -> Column:
    """Device label of a user agent, picked from the labels of the rules."""
    labels = [" ".join(["MOBILE" if m else "PC", b, md]) for _k, _p, m, b, md in DEVICE_RULES]
    return F.get(F.array(*[F.lit(v) for v in labels + ["PC"]]), device_rule_index(agent))


_SEPARATOR = "\u0000"


def joined_fields(line: Column | str) -> Column:
    """One regex pass over a line: for a line that fits the layout, its nine fields,
    each preceded by NUL; any other line comes back unchanged."""
    return F.regexp_replace(_col(line), COMBINED_LOG_REGEX,
                            "".join(_SEPARATOR + f"${i}" for i in range(1, 10)))


def fields_from_joined(line: Column | str, joined: Column | str) -> tuple[Column, Column]:
    """(layout_ok, array of the nine fields) from a line and its :func:`joined_fields`.

    The common case needs no further regex: the rewritten text starts with NUL
    and splits into exactly ten parts. Lines that already start with NUL or
    whose fields hold NUL fall back to a full match and one extraction per
    group, so the result is exact for every line.
    """
    ln, jn = _col(line), _col(joined)
    parts = F.split(jn, _SEPARATOR, -1)
    fast = jn.startswith(_SEPARATOR) & ~ln.startswith(_SEPARATOR) & (F.size(parts) == 10)
    ok = F.when(fast, F.lit(True)).otherwise(layout_ok(ln))
    fallback = F.array(*[F.regexp_extract(ln, COMBINED_LOG_REGEX, i) for i in range(1, 10)])
    return ok, F.when(fast, F.slice(parts, 2, 9)).otherwise(fallback)
