"""Turn raw documents into token ids, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again for the next stage.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, language, mixing, neardup, pii
from ledgerloom.llm.jobs import documents, pseudonym_secret
from ledgerloom.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set every document's language from its text; documents without any letters go.

    Without any stated language there is nothing to learn from, and all documents stay as they are.
    """
    known = language.references(docs)
    if not known:
        return docs
    found = language.identify(docs, known).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose members share 80 percent of their word shingles or more."""
    gone = neardup.near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    text = pii.pseudonymised(F.col("text"), pseudonym_secret(spark))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights: a document returns once per round that takes words of it."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the byte offsets where tokens end."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"))
    return encoded.withColumn("n_tokens", bpe.token_count(F.col("ids")))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymise),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; intermediate tables go to the shared checkpoint folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
