"""Language identification: known words first, then ever shorter character n-grams.

A word that was seen in learning is scored by its log frequency in each language. A word that
wasn't is scored by its longest character n-grams that were, from 5 characters down to 1. Each
word's scores are made a log posterior over the languages before they are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probe_analytics.llm.batches import text_blocks, texts_of
from probe_analytics.llm.samples import at_most_of_each

LETTERS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
#: Chunks kept with their scores inside a worker.
KNOWN_CHUNKS = 100_000
LONGEST_GRAM = 5


def grams(word: str, size: int) -> list[str]:
    marked = f"^{word}$" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log posteriors over `languages` for words and n-grams, from (word, language, count) rows."""

    def __init__(self, counts: list[tuple[str, str, int]]) -> None:
        self.languages = sorted({language for _, language, _ in counts})
        column = {language: i for i, language in enumerate(self.languages)}
        tables: list[defaultdict] = [defaultdict(lambda: np.zeros(len(column))) for _ in range(LONGEST_GRAM + 1)]
        for word, language, n in counts:
            tables[0][word][column[language]] += n
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    tables[size][gram][column[language]] += n
        # row 0 says nothing about the language; the others are those of words, then n-grams
        self.rows: list[dict[str, int]] = []
        posteriors = [np.zeros((1, len(column)))]
        for table in tables:
            first = sum(map(len, posteriors))
            self.rows.append({x: first + i for i, x in enumerate(table)})
            if table:
                logs = np.array([*table.values()]) + 0.5
                logs = np.log(logs / logs.sum(0))
                posteriors.append(logs - np.logaddexp.reduce(logs, axis=1, keepdims=True))
        self.posteriors = np.concatenate(posteriors)
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(column) + 1))

    def rows_of(self, word: str) -> list[int]:
        """The word's row, or those of its longest known n-grams."""
        if row := self.rows[0].get(word):
            return [row]
        for size in range(LONGEST_GRAM, 0, -1):
            table = self.rows[size]
            if seen := [table[g] for g in grams(word, size) if g in table]:
                return seen
        return [0]

    def learn(self, chunks: set[str]) -> None:
        """Score what stands between white space and isn't known yet; the last column counts words."""
        if len(self.known) + len(chunks) > KNOWN_CHUNKS:
            self.known.clear()
            self.scores = self.scores[:0]
        new = [chunk for chunk in chunks if chunk not in self.known]
        rows, weights, starts, words = [], [], [], []
        for chunk in new:
            starts.append(len(rows))
            rows.append(0)
            weights.append(0.0)
            found = LETTERS.findall(chunk.lower())
            words.append(len(found))
            for word in found:
                own = self.rows_of(word)
                rows += own
                weights += [1 / len(own)] * len(own)
        if new:
            sums = np.add.reduceat(self.posteriors[rows] * np.array(weights)[:, None], starts)
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, np.column_stack([sums, words])])

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and posterior probability of each text; `und` and 0 if there is no letter."""
        split = [text.split() for text in texts]
        self.learn({chunk for chunks in split for chunk in chunks})
        found = []
        for chunks in split:
            *logs, words = self.scores[[self.known[c] for c in chunks]].sum(0) if chunks else [0]
            if not words or not logs:
                found.append((UNDETERMINED, 0.0))
                continue
            odds = np.exp(np.array(logs) - max(logs))
            best = int(odds.argmax())
            found.append((self.languages[best], float(odds[best] / odds.sum())))
        return found


def fit_language_model(labelled: DataFrame, most_docs: int = 20_000, most_words: int = 60_000) -> LanguageModel:
    """Learn from columns doc_id, text, lang; rows without a text or language don't count.

    The sample has about `most_docs` documents, dealt evenly over the languages; a language with
    fewer gives all. Of each language's words, the `most_words` most frequent are kept; n-grams
    are those of the kept words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                counts: Counter = Counter()
                for text, language in zip(texts_of(block), block.column("lang").to_pylist()):
                    counts.update((word, language) for word in LETTERS.findall(text.lower()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in counts], pa.string()), pa.array([x for _, x in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                    ["word", "lang", "n"],
                )

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counted = at_most_of_each(rows, most_docs, "lang").select("text", "lang").mapInArrow(run, "word string, lang string, n bigint")
    words = counted.groupBy("word", "lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = words.withColumn("place", place).where(F.col("place") <= most_words).select("word", "lang", "n")
    return LanguageModel([tuple(row) for row in top.collect()])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns doc_id, lang_pred, score: one row for each row of `docs`, from its whole text.

    A text that is null, empty or without letters is `und` with score 0. Between languages that
    are equally likely, the first in alphabetical order is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = shared.value.predict(texts_of(block))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, lang_pred string, score double")
