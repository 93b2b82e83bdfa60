"""Corpus jobs: each reads whole tables of a folder and returns one DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, language, mixing, neardup, pii, quality, rules, topk, whitening
from ledgerloom.session import checkpoint_dir

#: Key of the pseudonyms; set it to link values across sessions.
SECRET_SETTING = "spark.ledgerloom.pseudonym.secret"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, by id, that no model learns from."""
    remainder = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4
    return F.coalesce(remainder == 2, F.lit(False))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode(documents(spark, folder).select("doc_id", "text"))
    ids = encoded.select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(ids).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, folder)
    reference = language.references(docs.where(~held_out()))
    found = language.identify(docs.select("doc_id", "text"), reference)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def pseudonym_secret(spark: SparkSession) -> str:
    """The session's key; a random one is drawn for the session if none is set."""
    if not spark.conf.get(SECRET_SETTING, ""):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and how many values of each kind that were."""
    changed = pii.pseudonymised(F.col("text"), pseudonym_secret(spark)).alias("changed")
    counts = [
        (F.size("changed.kinds") - F.size(F.array_remove("changed.kinds", kind))).alias(f"n_{kind}")
        for kind in ("email", "phone", "card", "ipv4", "date")
    ]
    return documents(spark, folder).select("doc_id", changed).select("doc_id", "changed.text", *counts)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document kept of each."""
    return neardup.near_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, beside its source's size and target."""
    laid, taken, sources = mixing.mix(documents(spark, folder))
    words = mixing.taken_words(laid, taken).alias("w")
    return words.join(F.broadcast(sources).alias("s"), F.col("w.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", "taken", "w.source"
    )


def quality_scores(spark: SparkSession, folder: str, good_from: float = 0.7) -> DataFrame:
    """Chance that each document is of good quality, learned from the labelled ones that are not held out."""
    checkpoint_dir(spark)
    counted = quality.with_statistics(documents(spark, folder).select("doc_id", "text")).checkpoint()
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    labels = labels.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("good"))
    score = quality.scorer(quality.train(counted.where(~held_out()).join(labels, "doc_id")))
    scored = counted.select("doc_id", held_out().alias("held_out"), score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))


#: Rows of a table whose embedding has a value in every component.
COMPLETE = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"


def nearest_vectors(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every vector whose id ``every`` divides.

    Components are scaled to integers: floor(256 * x).
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(COMPLETE)
    vectors = vectors.select("vec_id", scaled.alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding, in steps of 1/1024.

    ``deviation`` is null where it exceeds 64 bits.
    """
    steps = F.transform("embedding", lambda x: F.try_add(F.floor(x.cast("double") * 1024), F.lit(100_000)))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(COMPLETE).select("vec_id", steps.alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, against references counted on all of them."""
    docs = documents(spark, folder).select("doc_id", "lang", "text")
    return rules.judge(docs, rules.references(docs))
