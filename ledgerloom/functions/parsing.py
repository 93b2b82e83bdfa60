"""Typing of landed text: dates, times, money, flags and e-mail addresses.

Every function maps a text column to a typed column and yields NULL instead of
raising on input it cannot read, so one bad value never fails a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Formats the sources send, tried in this order.
US_DATE = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"
US_MINUTE_TIME = "M/d/yyyy H:mm"

# The whole text must have the format's shape; Spark's own patterns let more digits pass.
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
_US_MINUTE_TIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"
# An ISO-8601 date-time must carry a clock time; bare dates and years are not instants.
# It may end in Z or an offset, not in the name of a zone.
_ISO_DATETIME = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(:\d{1,2}([.]\d+)?)?(Z|[+-]\d{1,2}(:?\d{2})?)?$"

# Spellings of a boolean flag, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c) -> Column:
    """ISO-8601 date-time (space or T, optional fraction, Z or offset) in UTC."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATETIME), F.try_to_timestamp(c))


def parse_timestamp_multi(c) -> Column:
    """``M/d/yyyy H:mm`` (no seconds), else ISO-8601, else NULL.

    Already typed timestamps pass through unchanged.
    """
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(_US_MINUTE_TIME), F.try_to_timestamp(c, F.lit(US_MINUTE_TIME))), parse_iso_timestamp(c)
    )


def parse_date_multi(c) -> Column:
    """``M/d/yyyy``, else ``YYYY-MM-DD``, else NULL; impossible dates are NULL."""
    c = _col(c)
    return F.coalesce(F.when(c.rlike(_US_DATE), F.try_to_date(c, US_DATE)), F.try_to_date(c, ISO_DATE))


def normalize_email(c) -> Column:
    """Strip leading and trailing spaces (only U+0020) and lower-case."""
    return F.lower(F.btrim(_col(c), F.lit(" ")))


def cast_decimal(c, precision: int, scale: int) -> Column:
    """Fixed-precision value rounded half up; NULL if not a number or too large."""
    return _col(c).try_cast(DecimalType(precision, scale))


def parse_int(c) -> Column:
    """32-bit integer, NULL when the text is not one."""
    return _col(c).try_cast("int")


def parse_bool(c) -> Column:
    """Trimmed, case-insensitive flag words; anything else is NULL."""
    w = F.lower(F.trim(_col(c).cast("string")))
    return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))
