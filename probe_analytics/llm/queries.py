"""Ready-made jobs over stored tables: each takes a session and the folder that holds them.

Tables: `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html), `embeddings` (vec_id, embedding), `benchmark` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probe_analytics.llm.bpe import Vocabulary, decode, encode
from probe_analytics.llm.exact_dedup import exact_duplicates
from probe_analytics.llm.html_text import main_text
from probe_analytics.llm.item_search import rank_documents
from probe_analytics.llm.language import fit_language_model, predict_language
from probe_analytics.llm.mixing import mixing_plan, select_mixture, words_in
from probe_analytics.llm.near_dedup import near_duplicates
from probe_analytics.llm.neighbours import nearest_neighbours
from probe_analytics.llm.passages import remove_repeated_passages
from probe_analytics.llm.quality import fit_quality, score_quality
from probe_analytics.llm.samples import held_out
from probe_analytics.llm.token_files import id_checksums, read_token_files, write_token_files
from probe_analytics.llm.toxicity import fit_toxicity, score_toxicity
from probe_analytics.sources.sinks import fresh_path, write_table
from probe_analytics.sources.tables import read_table

MIX_LEVELS = ("domain", "lang", "source")
#: One large crawl against all smaller sources; English counts twice as much as another language.
MIX_WEIGHTS = {("crawl",): 1.0, ("curated",): 2.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}
#: Tokens to select, as a share of those that there are.
MIX_SHARE = 0.6
CRAWLS = ("src0",)


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds the tree's first level: `crawl` for sources that are crawls, else `curated`."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*CRAWLS), "crawl").otherwise("curated"))


def mix_documents(docs: DataFrame, most_epochs: int) -> DataFrame:
    """`docs` with `domain` and `mixing_epoch`, mixed to MIX_WEIGHTS and MIX_SHARE of all words."""
    docs = with_domain(docs)
    sized = write_table(docs.select("doc_id", *MIX_LEVELS, words_in(F.col("text")).alias("tokens")), "mixing_sizes")
    budget = MIX_SHARE * (sized.agg(F.sum("tokens")).first()[0] or 0)
    return select_mixture(docs, mixing_plan(sized, MIX_LEVELS, budget, MIX_WEIGHTS, most_epochs), MIX_LEVELS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture, once for each epoch in which they are read."""
    mixed = mix_documents(read_table(spark, folder, "documents"), most_epochs=4)
    return mixed.select("doc_id", "domain", "lang", "source", F.col("mixing_epoch").alias("epoch"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs.where(~held_out()), read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), 35, keep_text=False).drop("kept_text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, with sources as hosts and their languages as paths."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs.where(~held_out()), read_table(spark, folder, "labels")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    found = predict_language(docs, fit_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=75)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def tokenizer_file() -> str:
    """The word BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def vocabulary() -> Vocabulary:
    return Vocabulary.read(tokenizer_file())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    words = vocabulary()
    decoded = decode(encode(read_table(spark, folder, "documents"), words), words)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and returns where each document's ids lie in them, with a checksum."""
    path = fresh_path(spark, "token_files")
    with open(tokenizer_file(), encoding="utf-8") as file:
        write_token_files(read_table(spark, folder, "documents"), path, file.read(), end_id=2)
    return id_checksums(read_token_files(spark, path))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)
