"""Column expressions: geo paths, calendar features, id lists and feature values.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.settings import GEO_SEPARATOR, TIME_ORIGIN_MS, UNKNOWN_PLATFORM, UNKNOWN_PLATFORM_VALUE

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400

# A decimal number with optional sign, fraction and exponent, blanks around it allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geo_part(geo: Column | str, level: int) -> Column:
    """Part ``level`` (1-based) of a '>' separated geo path.

    A missing part is '' and a NULL path gives NULL: 'GB>H9' has parts
    'GB', 'H9' and ''.
    """
    return F.split_part(_col(geo), F.lit(GEO_SEPARATOR), F.lit(level))


def calendar_date(offset: Column | str, origin: int = TIME_ORIGIN_MS, unit: str = "ms") -> Column:
    """UTC calendar date of ``origin + offset``, read in ``unit`` ('ms' or 's').

    Works on whole days since 1970-01-01, so it does not depend on the
    session time zone and does not overflow for 64-bit offsets.  With
    ``unit='s'`` the sum is read as seconds, which lands about the year 48421.
    """
    per_day = {"ms": MS_PER_DAY, "s": SECONDS_PER_DAY}[unit]
    instant = _col(offset).cast("long") + F.lit(origin).cast("long")
    return F.date_from_unix_date(F.floor(instant / F.lit(per_day)).cast("int"))


def event_time(offset: Column | str, origin: int = TIME_ORIGIN_MS) -> Column:
    """The event instant: ``origin`` plus ``offset`` milliseconds, as a timestamp."""
    return F.timestamp_millis(_col(offset).cast("long") + F.lit(origin).cast("long"))


def day_of_week(date: Column) -> Column:
    """Day of week of a date, 0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(date) - 1).cast("int")


def month_of_year(date: Column) -> Column:
    """Month of a date, 1 to 12."""
    return F.month(date).cast("int")


def parse_id_list(text: Column | str) -> Column:
    """Integers of a text split at runs of white space; '' gives [] and NULL gives NULL."""
    return F.regexp_extract_all(_col(text), F.lit(r"\S+"), 0).cast("array<bigint>")


def format_id_list(ids: Column | str, sep: str = " ") -> Column:
    """Ids joined into one text with ``sep``."""
    return F.array_join(_col(ids).cast("array<string>"), sep)


def platform_value(platform: Column | str) -> Column:
    """Numeric platform feature: the unknown marker gives 4, NULL gives 0.

    Other text is read as a decimal number with surrounding blanks allowed;
    text that is not a number gives NULL, which marks the row as unusable.
    """
    p = _col(platform)
    return (
        F.when(p.isNull(), F.lit(0.0))
        .when(p == F.lit(UNKNOWN_PLATFORM), F.lit(UNKNOWN_PLATFORM_VALUE))
        .when(p.rlike(DECIMAL_TEXT), F.trim(p, F.lit(" \t\n\r\f")).try_cast("double"))
    )


def filled_value(c: Column | str) -> Column:
    """A numeric feature as DOUBLE with NULL read as 0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))
