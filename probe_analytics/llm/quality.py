"""Document quality: a classifier's evidence, corrected by what is known of the host and path.

The classifier learns from labelled documents which words and which runs of four bytes good
and bad texts prefer, and weighs this against a text's form. Its scores are averaged for each host,
shrunk towards the mean of all hosts, and for each path of a host, shrunk towards that host. How
strongly is learned from how much hosts, and paths within hosts, differ (empirical Bayes), so a site
with few documents keeps close to the prior. Only sums for each path move between machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probe_analytics.llm.batches import text_blocks
from probe_analytics.llm.logistic import fit_logistic
from probe_analytics.llm.samples import at_most
from probe_analytics.llm.wordhash import utf8, words_of
from probe_analytics.sources.sinks import write_table

#: Evidence counts of a prior are kept in this range.
STRENGTHS = (5.0, 10_000.0)
#: The most by which host and path may move a document's log odds.
MOST_SHIFT = 1.0
#: Words, and runs of bytes, are told apart by this many bits of their hashes.
BITS = 13
GRAM_BYTES = 4
#: Bytes of a text looked at in one go.
WINDOW = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """`leanings`: for each hashed word, then each hashed run of bytes, how much more good texts have of it
    (log ratio). `weights`: of a text's form, its words' and its runs' mean leaning, and the bias."""

    leanings: np.ndarray
    weights: np.ndarray


def hashed_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the share of each hashed word among its words, then the same of runs of bytes.

    Case counts in runs of bytes only. A text without words, or shorter than a run, has zeros there.
    """
    size = 1 << BITS
    words, _, _, firsts = words_of(texts, fold_case=True)
    words = (words >> np.uint64(64 - BITS)).astype(np.int64)
    raw, offsets = utf8(texts)
    for i in range(len(texts)):
        own = np.bincount(words[firsts[i] : firsts[i + 1]], minlength=size)
        grams = np.zeros(size, np.int64)
        for start in range(offsets[i], offsets[i + 1] - GRAM_BYTES + 1, WINDOW):
            part = raw[start : min(start + WINDOW + GRAM_BYTES - 1, offsets[i + 1])].astype(np.uint32)
            n = len(part) - GRAM_BYTES + 1
            code = sum(part[k : k + n] << np.uint32(8 * k) for k in range(GRAM_BYTES))
            grams += np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=size)
        yield np.concatenate([own / max(1, own.sum()), grams / max(1, grams.sum())])


def learn_leanings(rows: DataFrame) -> np.ndarray:
    """Log ratios of the mean shares in good and bad texts, from `rows` (text, quality 0 or 1).

    The texts are a bounded sample; each of a few tasks sums its own and passes on two rows of sums.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((2, 2 << BITS)), np.zeros(2)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                for quality, shares in zip(block.column("quality").to_pylist(), hashed_shares(block.column("text"))):
                    total[quality] += shares
                    n[quality] += 1
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(n), pa.array(total.tolist(), pa.list_(pa.float64()))], ["quality", "n", "shares"])

    parts = rows.select("text", F.col("quality").cast("int")).repartition(16).mapInArrow(sums, "quality int, n double, shares array<double>").collect()
    total, n = np.zeros((2, 2 << BITS)), np.zeros(2)
    for part in parts:
        total[part.quality] += part.shares
        n[part.quality] += part.n
    bad, good = total / np.maximum(n, 1)[:, None] + 0.1 / (1 << BITS)
    return np.log(good / bad) if n.all() else np.zeros(2 << BITS)


def with_evidence(docs: DataFrame, leanings: np.ndarray, columns: list[str]) -> DataFrame:
    """`columns` of each row of `docs`, and `signs`: the numbers that the classifier weighs."""
    shared = docs.sparkSession.sparkContext.broadcast(leanings.reshape(2, -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                means = [(s.reshape(2, -1) * shared.value).sum(1) for s in hashed_shares(block.column("text"))]
                signs = [form + mean.tolist() for form, mean in zip(block.column("signs").to_pylist(), means)]
                yield pa.RecordBatch.from_arrays([*map(block.column, columns), pa.array(signs, pa.list_(pa.float64()))], [*columns, "signs"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*columns, text.alias("text"), F.array(*[f.cast("double") for f in text_form(text)]).alias("signs"))
    return rows.mapInArrow(run, rows.drop("text").schema)


def text_form(text: Column) -> list[Column]:
    """Shares of a text that tell prose from junk; 0 for a text without characters."""
    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))

    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    return [
        10 * share(r"\p{Lu}{2}"),
        10 * share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"),
        10 * share(r"[!?.,]{2}"),
        5 * share(r"\p{N}"),
        F.regexp_count(text, F.lit(r"(?<!\S)(\S+)(?= \1(?!\S))")) / words,
        F.least(F.log1p(words), F.lit(5.0)) / 5,
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, most_docs: int = 20_000) -> QualityModel:
    """A classifier from `docs` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    About `most_docs` labelled documents are used: one half to learn what words and runs of bytes
    tell, the other to weigh it. Without any, every text scores 0.5.
    """
    chosen = at_most(labels.where("quality IN (0, 1)").select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi"), most_docs)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    first_half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    leanings = learn_leanings(rows.where(first_half))
    seen = with_evidence(rows.where(~first_half), leanings, ["quality"]).collect()
    prior = np.zeros(len(text_form(F.lit(""))) + 3)
    return QualityModel(leanings, fit_logistic(np.array([r.signs for r in seen]), np.array([r.quality for r in seen]), prior, 0.1) if seen else prior)


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: str) -> float:
    """Evidence count of the Beta prior that fits how groups (n, total) differ from `mean`."""
    off = F.col("total") / F.col("n") - F.col(mean)
    row = groups.where("n >= 5").agg(F.avg(F.col(mean) * (1 - F.col(mean))).alias("within"), F.avg(off * off - F.col(mean) * (1 - F.col(mean)) / F.col("n")).alias("between")).first()
    ratio = (row.within or 0) / row.between - 1 if row.between and row.between > 0 else STRENGTHS[1]
    return min(max(ratio, STRENGTHS[0]), STRENGTHS[1])


def score_quality(docs: DataFrame, model: QualityModel, host: str = "source", path: str = "lang") -> DataFrame:
    """Columns doc_id, evidence, host_quality, path_quality, score, kept: one row for each row of `docs`.

    `host` and `path` name the columns that say where a document comes from; null is a place of
    its own. `evidence` is the classifier's probability of good quality, `score` the corrected
    one; documents of 0.5 or more are kept. A null text counts as empty.
    """
    placed = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))
    total = sum((w * F.col("signs")[i] for i, w in enumerate(model.weights[:-1].tolist())), F.lit(float(model.weights[-1])))
    scored = with_evidence(placed, model.leanings, ["doc_id", "host", "path"]).select("doc_id", "host", "path", (1 / (1 + F.exp(-total))).alias("evidence"))
    scored = write_table(scored, "quality_evidence")

    paths = write_table(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")), "quality_paths")
    mean = (paths.agg(F.sum("total") / F.sum("n")).first() or [None])[0]
    mean = 0.5 if mean is None else mean
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("mean", F.lit(mean))
    k = _strength(hosts, "mean")
    hosts = hosts.select(F.col("host").alias("own_host"), ((F.lit(k * mean) + F.col("total")) / (F.col("n") + k)).alias("host_quality"))
    placed = paths.join(hosts, F.col("host").eqNullSafe(F.col("own_host"))).drop("own_host")
    k = _strength(placed, "host_quality")
    placed = write_table(
        placed.select(
            F.col("host").alias("own_host"), F.col("path").alias("own_path"), "host_quality",
            ((k * F.col("host_quality") + F.col("total")) / (F.col("n") + k)).alias("path_quality"),
        ),
        "quality_posteriors",
    )
    shift = _log_odds(F.col("path_quality")) - _log_odds(F.lit(mean))
    odds = _log_odds(F.col("evidence")) + F.least(F.greatest(shift, F.lit(-MOST_SHIFT)), F.lit(MOST_SHIFT))
    joined = scored.join(placed, F.col("host").eqNullSafe(F.col("own_host")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
    return joined.withColumn("score", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "evidence", "host_quality", "path_quality", "score", (F.col("score") >= 0.5).alias("kept")
    )
