"""Date and time expressions that do not depend on the session time zone.

Text dates are parsed by matching each value against an ordered list of
layouts and building the timestamp from the matched parts with
``try_make_timestamp_ntz``, so an impossible date (``31/02/2024``) is null and
no zone conversion happens on the way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanfold.functions.text import strip_ws

# Layouts tried in order: (regex over the trimmed value, order of the captured parts).
# Parts: Y four-digit year, y two-digit year, m month, d day, H hour, M minute, S second.
ISO_LAYOUTS = [
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", "YmdHMS"),
    (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$", "YmdHMS"),
    (r"^(\d{4})-(\d{2})-(\d{2})$", "Ymd"),
]
MONTH_FIRST = (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "mdY")
DAY_FIRST = (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "dmY")
DOTTED_SHORT_YEAR = (r"^(\d{2})\.(\d{2})\.(\d{2})$", "dmy")
# Two-digit years below this pivot are 20xx, the rest 19xx.
CENTURY_PIVOT = 69


def layouts(dayfirst: bool = False) -> list[tuple[str, str]]:
    return ISO_LAYOUTS + [DAY_FIRST if dayfirst else MONTH_FIRST, DOTTED_SHORT_YEAR]


def _parse_layout(s: Column, pattern: str, parts: str) -> Column:
    got = {p: F.regexp_extract(s, pattern, i + 1).cast("int") for i, p in enumerate(parts)}
    if "Y" in got:
        year = got["Y"]
    else:
        yy = got["y"]
        year = F.when(yy < CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    zero = F.lit(0)
    ts = F.try_make_timestamp_ntz(year, got["m"], got["d"], got.get("H", zero), got.get("M", zero),
                                  got.get("S", zero).cast("decimal(8,6)"))
    # A second of 60 would roll over to the next minute.
    return F.when(s.rlike(pattern) & (got.get("S", zero) < 60), ts)


def parse_datetime_col(col: Column, dayfirst: bool = False, extra_layouts=()) -> Column:
    """Timestamp (no zone) of a text value in one of the known layouts, else null."""
    s = strip_ws(col.cast("string"))
    tries = [_parse_layout(s, p, parts) for p, parts in list(layouts(dayfirst)) + list(extra_layouts)]
    return F.coalesce(*tries)


def shift_months(col: Column, months) -> Column:
    """Add calendar months keeping the time of day; a missing day becomes the month's last."""
    return col + F.make_interval(F.lit(0), F.lit(months))


def shift_duration(col: Column, hours: int = 0, minutes: int = 0, sign: int = 1) -> Column:
    iv = F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes), F.lit(0))
    return col + iv if sign >= 0 else col - iv


def shift_date(col: Column, direction: str, amount: int, unit: str, dayfirst: bool = False,
               is_text: bool = False) -> Column:
    """Shift by ``amount`` days, months or years (``direction`` add or subtract),
    parsing text first; a day missing in the target month becomes its last day."""
    if unit not in ("days", "months", "years"):
        raise ValueError(f"unknown shift unit: {unit}")
    if direction not in ("add", "subtract"):
        raise ValueError(f"unknown shift direction: {direction}")
    t = parse_datetime_col(col, dayfirst) if is_text else col
    k = int(amount) if direction == "add" else -int(amount)
    if unit == "days":
        return t + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(k))
    months = k if unit == "months" else 12 * k
    return t + F.make_interval(F.lit(0), F.lit(months))


def extract_part(col: Column, part: str, dayfirst: bool = False, is_text: bool = False) -> Column:
    """``date`` as ``YYYY-MM-DD`` or ``time`` as ``HH:MM:SS`` text, parsing text first."""
    t = parse_datetime_col(col, dayfirst) if is_text else col
    if part == "date":
        return F.date_format(t, "yyyy-MM-dd")
    if part == "time":
        return F.date_format(t, "HH:mm:ss")
    raise ValueError(f"unknown date part: {part}")
