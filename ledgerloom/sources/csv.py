"""Headered reference files, read whole with numeric columns typed; bad files fail the read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, StructType

# Quotes within values are doubled; spaces at either end of a value belong to it.
FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What an empty field is read as before it becomes NULL; a quoted empty field stays an empty text.
NO_VALUE = "\u0000"


class EmptyFileError(ValueError):
    """A reference file without data rows."""


def read_reference_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole headered file.  Missing files, malformed rows and header-only files fail.

    Columns that hold only numbers get a numeric type; all others, dates among
    them, keep their text.  Only empty fields become NULL (``NA`` stays text).
    Values may hold line breaks, so one task reads each file.
    """
    reader = spark.read.options(**FORMAT, multiLine=True, mode="FAILFAST", nullValue=NO_VALUE, emptyValue="")
    inferred = reader.option("inferSchema", True).csv(path).schema
    kept = [StructField(f.name, f.dataType if isinstance(f.dataType, NumericType) else StringType()) for f in inferred]
    df = reader.option("inferSchema", False).option("enforceSchema", False).schema(StructType(kept)).csv(path)
    if df.isEmpty():
        raise EmptyFileError(f"{path}: no data rows")
    return df


def write_reference_csv(df: DataFrame, path: str) -> None:
    """Write one headered file, quoting as needed and NULL as an empty field."""
    df.coalesce(1).write.mode("overwrite").options(**FORMAT, nullValue="", emptyValue='""').csv(path)
