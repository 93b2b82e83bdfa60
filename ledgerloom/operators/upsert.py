"""Merge (upsert) by key: update matched rows, insert new ones, never delete.

``upsert`` states the result as a DataFrame: target rows whose key is not in
the source, plus every source row (``left_anti`` join and union, one shuffle
of each side on the key).  New source columns are appended and read NULL on
old rows.  ``write_upsert`` applies it to a Parquet table partitioned by a
column, rewriting only the partitions the merge touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.merge_index import MergeIndex
from ledgerloom.session import stored_copy


class DuplicateSourceKeyError(ValueError):
    """The merge source holds a key more than once, so the result would be ambiguous."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Reject a source with repeated keys (one aggregate job, no data to the driver)."""
    dup = source.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateSourceKeyError(f"merge source repeats key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check_keys: bool = True) -> DataFrame:
    """Target rows not matched by ``keys`` plus all source rows (columns: target's, then new ones)."""
    if check_keys:
        assert_unique_keys(source, keys)
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    merged = kept.unionByName(source, allowMissingColumns=True)
    order = list(target.columns) + [c for c in source.columns if c not in target.columns]
    return merged.select(*order)


def overwrite_partitions(content: DataFrame, table: str) -> None:
    """Replace the partitions that ``content`` has rows for and leave the others."""
    conf, mode = content.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        content.write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)


def upsert_table(
    spark,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    index: MergeIndex | None = None,
) -> list:
    """Merge ``source`` into a partitioned catalog table, rewriting only touched partitions.

    The source is computed once.  The partitions that hold old versions of its rows come from
    the ``index`` if there is one, and otherwise from the table's key columns; only these and
    the rows' new partitions are read.  Their new content is stored in the shared checkpoint
    folder before it replaces them.  Partitions left empty are dropped.  Returns the dropped
    values.  Rerunning with the same source leaves the table unchanged.
    """
    source = stored_copy(source, "merge-source")
    assert_unique_keys(source, keys)
    target = spark.table(table)
    new_cols = [c for c in source.columns if c not in target.columns]
    if new_cols:
        types = dict(source.dtypes)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{c}` {types[c]}' for c in new_cols)})")
        target = spark.table(table)
    if index is None:
        old = target.join(source.select(*keys), list(keys), "left_semi").select(partition_col)
    else:
        old = index.places(source)
        index.add(source)
    touched = {r[0] for r in old.unionByName(source.select(partition_col)).distinct().collect()}
    if not touched:
        return []
    in_touched = target.where(among(partition_col, touched))
    content = upsert(in_touched, source, keys, check_keys=False).select(*target.columns)
    content = stored_copy(content, "merge-content")
    present = {r[0] for r in content.select(partition_col).distinct().collect()}
    overwrite_partitions(content.hint("rebalance", F.col(partition_col)), table)
    emptied = [v for v in touched if v not in present]
    drop_partitions(spark, table, [{partition_col: v} for v in emptied])
    return emptied


def among(column: str, values) -> Column:
    """True where a column has one of some values, NULL included; as literals, so that partitions are pruned."""
    c = F.col(column)
    found = c.isin([v for v in values if v is not None])
    return F.coalesce(found, F.lit(False)) | c.isNull() if None in values else found


def semi_null_safe(df: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among ``values`` (NULL matches NULL)."""
    v = values.select(F.col(col).alias("_v"))
    return df.join(v, df[col].eqNullSafe(v["_v"]), "left_semi")


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if hasattr(v, "isoformat") and not isinstance(v, str):
        kind = "TIMESTAMP" if hasattr(v, "hour") else "DATE"
        return f"{kind} '{v.isoformat(sep=' ') if kind == 'TIMESTAMP' else v.isoformat()}'"
    return "'" + str(v).replace("'", "''") + "'"


def drop_partitions(spark, table: str, specs: Sequence[dict]) -> None:
    """Drop several partitions in one ``ALTER TABLE``; missing partitions or tables are a no-op."""
    if not specs or not spark.catalog.tableExists(table):
        return
    parts = [", ".join(f"{k} = {_sql_literal(v)}" for k, v in spec.items()) for spec in specs]
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({p})" for p in parts))


def drop_partition(spark, table: str, spec: dict) -> None:
    drop_partitions(spark, table, [spec])
