"""Publishing a result as a fully replaced table of a layer's schema.

The new content is written to a fresh folder first; the catalog entry is
then created or pointed at it in one statement, so readers see either the
old or the new table, never a partial one.  Earlier folders are left for a
retention job to remove.

Rules on single rows are counted while the rows are written, so checking them costs no
further scan and describes exactly what was published.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractBroken(ValueError):
    """A table's columns differ from their declared names and types."""


@dataclass(frozen=True)
class RowRule:
    """What must hold in each row; a NULL condition counts as holding."""

    name: str
    holds: Column
    severity: str = "error"


@dataclass(frozen=True)
class Published:
    """A published table, its number of rows, and for each rule how many rows break it."""

    table: str
    rows: int
    broken: dict[str, int] = field(default_factory=dict)


def require_contract(df: DataFrame, contract: StructType, name: str) -> DataFrame:
    """The frame with its columns in declared order; other names or types raise ``ContractBroken``."""
    declared = {f.name: f.dataType.simpleString() for f in contract.fields}
    found = dict(df.dtypes)
    if found != declared:
        wrong = sorted(c for c in declared.keys() | found.keys() if declared.get(c) != found.get(c))
        raise ContractBroken(f"{name}: " + ", ".join(f"{c} is {found.get(c)}, not {declared.get(c)}" for c in wrong))
    return df.select(*declared)


def publish_checked(spark: SparkSession, df: DataFrame, schema: str, name: str, rules: Sequence[RowRule] = (),
                    contract: StructType | None = None) -> Published:
    """Replace ``schema.name`` with ``df`` and count its rows and the broken rules during the write.

    A broken ``contract`` stops before anything is written; broken rules are only reported.
    """
    if contract is not None:
        df = require_contract(df, contract, f"{schema}.{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{root}/{schema}.db/{name}/version={uuid.uuid4().hex}"
    seen = Observation()
    counts = [F.count_if(~rule.holds).alias(f"broken{i}") for i, rule in enumerate(rules)]
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.parquet(path)
    table = f"{schema}.{name}"
    if spark.catalog.tableExists(table) and spark.table(table).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE {table}")  # only the entry: the files lie outside the catalog's care
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    found = seen.get
    return Published(table, found.get("rows", 0), {r.name: found.get(f"broken{i}", 0) for i, r in enumerate(rules)})


def publish_table(spark: SparkSession, df: DataFrame, schema: str, name: str) -> str:
    """Replace ``schema.name`` with ``df`` (creating the schema if absent); returns the table name."""
    return publish_checked(spark, df, schema, name).table
