"""Small column builders shared by the gold, quality and observability jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel end of an open validity window.
FAR_FUTURE = "9999-12-31 00:00:00"

REASON_PREFIX = "null natural key column(s): "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def close_open_interval(c) -> Column:
    """Replace an open (NULL) window end with the far-future sentinel."""
    return F.coalesce(_col(c), F.lit(FAR_FUTURE).cast("timestamp"))


def day_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def day_start(c) -> Column:
    """Midnight UTC of a timestamp's day, as a timestamp."""
    return F.date_trunc("day", _col(c))


def safe_rate(numerator, denominator, digits: int = 4) -> Column:
    """Ratio of two non-negative counts rounded half up to ``digits`` places; NULL on a zero denominator.

    Rounded as ``floor((a * 2 * 10^d + b) / (2 * b)) / 10^d``: the quotient of two
    exactly representable integers is correctly rounded, so no intermediate
    rounding can push a half the wrong way.
    """
    scale = 10 ** digits
    a = _col(numerator).cast("long")
    b = F.nullif(_col(denominator).cast("long"), F.lit(0))
    return (F.floor((a * F.lit(2 * scale) + b) / (b * F.lit(2))) / F.lit(float(scale))).cast("double")


def scd_version_key(key_cols: Sequence[str], valid_from) -> Column:
    """Version id: a digest of the natural key and the version start."""
    parts = [F.coalesce(_col(k).cast("string"), F.lit("")) for k in key_cols]
    parts.append(F.date_format(_col(valid_from), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return F.md5(F.concat_ws("||", *parts))


def pack_digests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Digests in hexadecimal digits as bytes: half as much for a shuffle to carry."""
    return df.withColumns({c: F.unhex(c) for c in columns})


def unpack_digests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Digests packed by ``pack_digests`` as lower-case hexadecimal digits again."""
    return df.withColumns({c: F.lower(F.hex(c)) for c in columns})


def null_key_reason(key_cols: Sequence[str], values: Mapping[str, Column] | None = None) -> Column:
    """``null natural key column(s): a, b`` naming NULL keys in declared order.

    NULL when every key column is set.  ``values`` may name what to test instead of a column.
    """
    names = [F.when((values or {}).get(k, F.col(k)).isNull(), F.lit(k)) for k in key_cols]
    listed = F.concat_ws(", ", *names)
    return F.when(listed != "", F.concat(F.lit(REASON_PREFIX), listed))


def row_to_json(cols: Sequence[str]) -> Column:
    """The row as a JSON object, NULL members kept, times as ISO-8601 UTC text."""
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def health_status(pipeline_status, reconciliation_matched, quarantined_count) -> Column:
    """First matching status of a load: failed, mismatch, quarantined, clean, incomplete."""
    ps, rm, qc = _col(pipeline_status), _col(reconciliation_matched), _col(quarantined_count)
    return (
        F.when(ps == "failed", "pipeline_failed")
        .when(rm == F.lit(False), "reconciliation_mismatch")
        .when(qc > 0, "quarantined_rows_present")
        .when((ps == "success") & (rm == F.lit(True)), "clean")
        .otherwise("incomplete_data")
    )
