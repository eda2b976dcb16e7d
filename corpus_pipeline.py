"""From raw documents to token ids: language, exact copies, near copies, mixture, encoding.

Each stage takes a session, the documents that the stage before kept and the folder of the stored
tables, and returns documents with the same columns; the last one returns token ids. `run` writes
every stage's result to the shared folder, so a lost executor never costs more than one stage.
Documents are followed by `doc_id` and text: rows that repeat both are one document, texts that
share an id are several. Rows without an id leave at the first stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probe_analytics.llm.bpe import encode
from probe_analytics.llm.exact_dedup import exact_duplicates
from probe_analytics.llm.language import UNDETERMINED, fit_language_model, predict_language
from probe_analytics.llm.near_dedup import near_duplicates
from probe_analytics.llm.queries import mix_documents, vocabulary
from probe_analytics.llm.samples import held_out
from probe_analytics.sources.sinks import write_table
from probe_analytics.sources.tables import read_table

#: Documents whose language is less certain than this go.
LEAST_CERTAIN = 0.5


#: What the stages read of documents; other columns go along, whatever their names.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Packs the columns that a stage doesn't read into one, so none clashes with the stage's own."""

    @wraps(stage)
    def run_packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        if not others:
            return stage(spark, docs, folder)
        packed = docs.select(*[c for c in docs.columns if c in DOCUMENT_COLUMNS], F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns"))
        found = stage(spark, packed, folder)
        return found.select(*[F.col(f"other_columns.`{c}`").alias(c) if c in others else c for c in docs.columns])

    return run_packed


def text_key() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


@keeps_columns
def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; `lang` becomes the language found."""
    keyed = docs.withColumn("text_sha256", text_key())
    asked = keyed.where("doc_id IS NOT NULL").select(F.struct("doc_id", "text_sha256").alias("doc_id"), "text")
    found = predict_language(asked, fit_language_model(docs.where(~held_out())))
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAIN)).select("doc_id.*", "lang_pred").distinct()
    return keyed.join(found, ["doc_id", "text_sha256"]).withColumn("lang", F.col("lang_pred")).select(docs.columns)


@keeps_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, and one row of each document."""
    key = ["doc_id", "text_sha256"]
    kept = write_table(exact_duplicates(docs).where("kept").groupBy(*key).agg(F.count("*").alias("n_rows")), "corpus_kept_texts")
    keyed = docs.withColumn("text_sha256", text_key())
    once = keyed.join(kept.where("n_rows = 1"), key, "left_semi")
    repeated = keyed.join(kept.where("n_rows > 1"), key, "left_semi").dropDuplicates(key)  # only these texts move
    return once.unionByName(repeated).select(docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    texts = docs.select("doc_id", text_key().alias("text_sha256")).groupBy("doc_id").agg(F.min("text_sha256").alias("first_text"), F.count("*").alias("n"))
    shared = write_table(texts.where("n > 1").select("doc_id", "first_text"), "corpus_shared_ids")
    # of texts that share an id, all but one get another: a negative hash of both
    other = F.when(F.col("first_text").isNotNull() & (F.col("first_text") != text_key()), -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))
    named = docs.join(shared, "doc_id", "left").withColumn("near_id", F.coalesce(other, F.col("doc_id").cast("bigint")))
    kept = near_duplicates(named.select(F.col("near_id").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("near_id")).distinct()
    return named.join(kept, "near_id", "left_semi").select(docs.columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mixed to the target weights, none of them twice."""
    return mix_documents(docs, most_epochs=1).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Columns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers)."""
    return encode(docs, vocabulary()).select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
