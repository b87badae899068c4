"""Date helpers: named range presets, UTC dates of instants, dates from parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtide.functions.keys import strip

# Range presets that the platforms and the scheduler name, with their length in days.
DAY_PRESETS = {"LAST_7_DAYS": 7, "LAST_30_DAYS": 30, "LAST_90_DAYS": 90, "LAST_180_DAYS": 180}
MONTH_PRESETS = ("THIS_MONTH", "LAST_MONTH")
DEFAULT_PRESET = "LAST_30_DAYS"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def preset_key(preset: Column | str) -> Column:
    """Upper case, trimmed, ``-`` as ``_``; null or empty means the default preset."""
    k = F.upper(F.regexp_replace(strip(preset), "-", "_"))
    return F.when(k.isNull() | (k == ""), F.lit(DEFAULT_PRESET)).otherwise(k)


def is_known_preset(key: Column) -> Column:
    return key.isin(*DAY_PRESETS, *MONTH_PRESETS)


def resolve_preset(key: Column, as_of: Column) -> tuple[Column, Column, Column, Column]:
    """(resolved_key, is_fallback, start, end) for a preset key as of a date.

    ``LAST_N_DAYS`` is the N days ending on ``as_of`` inclusive; ``THIS_MONTH`` runs
    from the first of the month to ``as_of``; ``LAST_MONTH`` is the whole previous
    month.  Any other key falls back to the default and is flagged.
    """
    known = is_known_preset(key)
    resolved = F.when(known, key).otherwise(F.lit(DEFAULT_PRESET))
    start = F.lit(None).cast("date")
    for name, days in DAY_PRESETS.items():
        start = F.when(resolved == name, F.date_sub(as_of, days - 1)).otherwise(start)
    prev = F.add_months(as_of, -1)
    start = (F.when(resolved == "THIS_MONTH", F.trunc(as_of, "month"))
             .when(resolved == "LAST_MONTH", F.trunc(prev, "month"))
             .otherwise(start))
    end = F.when(resolved == "LAST_MONTH", F.last_day(prev)).otherwise(as_of)
    return resolved, ~known, start, end


def window_days(start: Column, end: Column) -> Column:
    """All days of an inclusive window; empty when the window is reversed or open."""
    return F.when(start.isNotNull() & end.isNotNull() & (start <= end),
                  F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date from numeric parts; null when missing or impossible (e.g. Feb 30)."""
    return F.try_to_date(F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string")),
                         "y-M-d")


def iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date, null if absent or invalid."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def compact_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` text as a date, null if invalid."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, "yyyyMMdd")
