"""Text helpers shared by the operators: words, code points, batches of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Rows and bytes that travel to a Python worker together; each side holds whole batches.
ROWS_PER_BATCH = 1_000
BYTES_PER_BATCH = 16_000_000


def bound_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches, so that a worker never gets many long texts at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def runs(lengths: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Split a list of texts into consecutive runs of about ``most`` characters.

    A text longer than ``most`` forms a run of its own; no text is ever cut.
    """
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def map_runs(
    docs: DataFrame,
    used: list[str],
    made: str,
    start: Callable[[], Callable[..., dict[str, list]]],
    keep: bool = False,
    most_bytes: int = 2_000_000,
) -> DataFrame:
    """Make the columns ``made`` from the columns ``used``, a few megabytes of text at a time.

    The used columns go, unless ``keep`` is set.

    ``start`` runs once per task and returns a function of the used columns' values
    (lists) to the made columns' values.  The first used column tells how large a
    row is; a larger row is handled alone, so memory follows the largest text and
    not the number of rows that arrive together.  Columns named like a made one are
    replaced.  Bounds the session's Arrow batches.
    """
    bound_batches(docs.sparkSession)
    new = StructType.fromDDL(made)
    kept = [c for c in docs.columns if (keep or c not in used) and c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    types = {f.name: to_arrow_type(f.dataType) for f in new.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(used[0])), 0).to_pylist()
            for a, b in runs(sizes, most_bytes):
                part = batch.slice(a, b - a)
                found = make(*[part.column(c).to_pylist() for c in used])
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(found[f.name], type=types[f.name]) for f in new.fields],
                    names=schema.names,
                )

    needed = [*kept, *(c for c in used if c not in kept)]
    return docs.select(needed).mapInArrow(run, schema)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """One flag per code point: is it a letter?"""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


class WordHashes(dict):
    """64-bit hash by word; forgets all words once it holds ``most`` of them."""

    def __init__(self, most: int = 250_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value
