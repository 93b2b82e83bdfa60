"""SimHash fingerprints and the search for all within a Hamming radius, in column functions only.

A text's terms are its pairs of neighbouring words.  Each term is hashed to 128
bits and votes for or against every bit with its weight, the term's length times
its number of occurrences.  The fingerprint holds the bits with more votes for
than against, so texts that share many terms have fingerprints that differ in few bits.

Votes are counted for two bits at once in the halves of a 64-bit sum, and summed
within each task before anything is shuffled.

Defined results: case does not matter; a null text counts as empty; the empty text
has a fingerprint of its own; equal texts have equal fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = ("high", "low")
LANES = (1 << 32) + 1


def with_fingerprints(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, high, low) with the 128 bits of every text; rows that share a key must share the text."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    terms = (
        texts.select(key, words.alias("words"))
        .select(key, F.inline(F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))))
        .select(
            key,
            F.xxhash64("words", "next").alias("high"),
            (F.length("words") + F.coalesce(F.length("next"), F.lit(0)) + 1).cast("long").alias("weight"),
        )
        .withColumn("low", F.xxhash64("high"))
    )
    votes = [
        F.sum(F.shiftrightunsigned(part, i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"{part}{i}")
        for part in PARTS
        for i in range(32)
    ]
    counted = terms.groupBy(key).agg(F.sum("weight").alias("all"), *votes)
    return counted.select(key, *[_bits(part).alias(part) for part in PARTS])


def _bits(part: str) -> Column:
    """Bit i is set where more than half of all votes were for it."""
    bits = []
    for i in range(32):
        both = F.col(f"{part}{i}")
        for votes, place in ((both.bitwiseAND(F.lit((1 << 32) - 1)), i), (F.shiftrightunsigned(both, 32), i + 32)):
            set_bit = F.lit(1 << place if place < 63 else -(1 << 63)).cast("long")
            bits.append(F.when(votes * 2 > F.col("all"), set_bit).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(part), 16, "0") for part in (high, low)]))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def near_fingerprints(fingerprints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of different fingerprints (high, low) that differ in at most ``radius`` bits.

    The 128 bits are cut into ``blocks`` blocks.  At most ``radius`` of them hold a
    difference, so the others agree: there is one table for every choice of
    ``blocks - radius`` blocks, keyed by their bits, and each pair meets in at
    least one.  Returns high, low, other_high, other_low, each pair both ways.
    """
    edges = [round(i * 128 / blocks) for i in range(blocks + 1)]
    tables = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        halves = [m - (1 << 64) if m >> 63 else m for m in (mask >> 64, mask & ((1 << 64) - 1))]
        keys = [F.col(part).bitwiseAND(F.lit(half).cast("long")) for part, half in zip(PARTS, halves, strict=True)]
        tables.append(F.struct(F.lit(len(tables)).alias("table"), keys[0].alias("a"), keys[1].alias("b")))
    rows = fingerprints.select(*PARTS).distinct().select(*PARTS, F.explode(F.array(*tables)).alias("key"))
    x, y = (
        rows.select("key.*", *[F.col(part).alias(f"{side}{part}") for part in PARTS]) for side in ("", "other_")
    )
    apart = distance((F.col("high"), F.col("low")), (F.col("other_high"), F.col("other_low")))
    return (
        x.join(y, ["table", "a", "b"])
        .where((apart > 0) & (apart <= radius))
        .select("high", "low", "other_high", "other_low")
        .distinct()
    )
