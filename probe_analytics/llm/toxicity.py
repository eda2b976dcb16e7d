"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read the words of a clause: one each for negation, reported speech and who is
addressed remembers what it has seen; one for insults and one for threats match. Composed, they
say of every insult or threat in which kind of clause it stands, so "he never said you are an
idiot" counts for less than "you idiot". Insults and further threats are learned from labelled
documents, as words and stems, and so is the weight of each kind of clause, starting from given ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probe_analytics.llm.batches import text_blocks, texts_of
from probe_analytics.llm.logistic import fit_logistic
from probe_analytics.llm.samples import at_most

#: Words, ends of clauses, and the end of a contraction such as "can't".
WORDS = regex.compile(r"\p{L}+|[.,;:!?]|(?<=n)['’]t\b")
INSULT, THREAT, TARGET, NEGATION, REPORT, END = "insult", "threat", "target", "negation", "report", "end"
#: A threat whose target follows in the same clause.
AIMED = "aimed"
#: Function words of the grammar in English, German, French and Spanish.
CLASSES = {
    THREAT: "töten töte umbringen tuer tuerai matar mataré",
    TARGET: "you your yourself u du dich dir ihr euch tu toi vous te usted ustedes vosotros",
    NEGATION: "not never no 't ’t cannot nicht nie kein keine pas jamais aucun nunca jamás ningún",
    REPORT: "said says say wrote called sagte sagt schrieb nannte dit disait écrit dijo dice escribió",
}
GRAMMAR_WORDS = {word: kind for kind, words in CLASSES.items() for word in words.split()} | {mark: END for mark in ".,;:!?"}
#: How verbs of a threat begin, whatever their ending.
THREAT_STEMS = {*"kill hurt destroy murder shoot stab strangl erschieß erstech".split()}
STEM_LETTERS = range(3, 9)
#: Chunks kept with their classes inside a worker.
KNOWN_CHUNKS = 500_000


@dataclass(frozen=True)
class Transducer:
    """Moves between states on some classes of words, and writes marks on some."""

    moves: dict[tuple[int, str], int] = field(default_factory=dict)
    marks: dict[tuple[int, str], str] = field(default_factory=dict)

    def __matmul__(self, other: Transducer) -> Transducer:
        """Both read the same words; where both write, the marks are joined."""
        kinds = {k for t in (self, other) for _, k in [*t.moves, *t.marks]}
        states = [sorted({0, *t.moves.values()}) for t in (self, other)]
        width = max(states[1]) + 1
        moves, marks = {}, {}
        for (a, b), kind in product(product(*states), kinds):
            moves[a * width + b, kind] = self.moves.get((a, kind), a) * width + other.moves.get((b, kind), b)
            if written := self.marks.get((a, kind), "") + other.marks.get((b, kind), ""):
                marks[a * width + b, kind] = written
        return Transducer(moves, marks)


def remembers(kind: str, mark: str) -> Transducer:
    """Adds `mark` to insults and threats after a word of `kind` in the same clause."""
    return Transducer({(0, kind): 1, (1, END): 0}, {(1, INSULT): mark, (1, THREAT): mark, (1, AIMED): mark})


#: Reads a clause from its end, so that "I will kill you" is known to be aimed at someone.
BACKWARDS = Transducer({(0, TARGET): 1, (1, END): 0}, {(1, THREAT): AIMED})
ADDRESSED = remembers(TARGET, "t")
ADDRESSED.marks[0, AIMED] = "t"
GRAMMAR = remembers(NEGATION, "n") @ remembers(REPORT, "r") @ ADDRESSED @ Transducer(marks={(0, INSULT): "i", (0, THREAT): "h", (0, AIMED): "h"})
#: Weights before learning of each kind of clause, for the logarithm of one more than their number.
PRIOR = {"i": 6.0, "ti": 7.0, "ni": 3.0, "nti": 3.5, "ri": 3.0, "rti": 3.5, "nri": 2.0, "nrti": 2.0}
PRIOR |= {"h": 0.5, "th": 6.0, "nh": 0.25, "nth": 3.0, "rh": 0.25, "rth": 3.0, "nrh": 0.25, "nrth": 2.0}
BIAS = -4.0


class ToxicityModel:
    def __init__(self, stems: dict[str, bool], weights: np.ndarray | None = None, threats: frozenset[str] = frozenset()) -> None:
        """`stems`: what was learned; true for a whole word, false for how a word begins. `threats`: those
        of them that are threats; the others are insults."""
        self.stems = stems
        self.threats = threats
        self.weights = np.array([*PRIOR.values(), BIAS]) if weights is None else weights
        self.known: dict[str, tuple[str, ...]] = {}

    def stem(self, word: str) -> str | None:
        """The learned word or stem that a word belongs to."""
        return word if word in self.stems else next((word[:n] for n in STEM_LETTERS if self.stems.get(word[:n]) is False), None)

    def kind(self, word: str) -> str | None:
        if stem := self.stem(word):
            return THREAT if stem in self.threats else INSULT
        return GRAMMAR_WORDS.get(word) or (THREAT if any(word[:n] in THREAT_STEMS for n in STEM_LETTERS) else None)

    def clauses(self, text: str) -> list[int]:
        """How many insults and threats stand in each kind of clause, in the order of PRIOR."""
        known, chunks = self.known, text.split()
        if len(known) > KNOWN_CHUNKS:
            known.clear()
        for chunk in chunks:
            if chunk not in known:
                known[chunk] = tuple(k for w in WORDS.findall(chunk.lower()) if (k := self.kind(w)))
        kinds = [kind for own in filter(None, map(known.__getitem__, chunks)) for kind in own]
        if THREAT in kinds:
            state = 0
            for i in range(len(kinds) - 1, -1, -1):
                kind = kinds[i]
                kinds[i] = BACKWARDS.marks.get((state, kind), kind)
                state = BACKWARDS.moves.get((state, kind), state)
        found: Counter = Counter()
        state = 0
        for kind in kinds:
            if mark := GRAMMAR.marks.get((state, kind)):
                found[mark] += 1
            state = GRAMMAR.moves.get((state, kind), state)
        return [found[mark] for mark in PRIOR]

    def scores(self, clauses: np.ndarray) -> np.ndarray:
        total = np.log1p(clauses) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def features(text: str) -> set[str]:
    """The distinct words of a text (ending in a space) and the beginnings of words."""
    words = {w for w in WORDS.findall(text.lower()) if len(w) > 2}
    return {w + " " for w in words} | {w[:n] for w in words for n in STEM_LETTERS if len(w) > n}


def learn_insults(rows: DataFrame, most: int, least_share: float = 0.01) -> dict[str, bool]:
    """Words and stems that toxic documents have and others hardly ever have.

    Of the `most` commonest, those are chosen one by one that give the largest number of toxic
    documents one of the three insults that each is to have, as long as they do so for
    `least_share` of these documents and three at least. So a word that is merely frequent in
    copies of one toxic text isn't learned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                counts = (Counter(), Counter())
                for text, toxic in zip(texts_of(block), block.column("toxic").to_pylist()):
                    counts[toxic].update({*WORDS.findall(text.lower())})
                for toxic, found in enumerate(counts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(found.values(), pa.int64())], ["word", "toxic", "n"]
                    )

    sums = F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")
    words = rows.select("text", "toxic").mapInArrow(count, "word string, toxic int, n bigint").where("length(word) > 2").groupBy("word").agg(*sums)
    stems = F.expr(f"transform(sequence({STEM_LETTERS[0]}, greatest({STEM_LETTERS[0]}, least({STEM_LETTERS[-1]}, length(word) - 1))), n -> left(word, n))")
    counted = words.select(F.explode(F.array_append(stems, F.concat("word", F.lit(" ")))).alias("feature"), "bad", "good")
    counted = counted.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    top = counted.where("bad >= 3 AND bad >= 30 * good").orderBy(F.desc("bad"), "feature").limit(most).collect()
    names = [row.feature for row in top]
    places = {name: i for i, name in enumerate(names)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[places[f] for f in features(t) if f in places] for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["found"])

    toxic = rows.where("toxic = 1").select("text").mapInArrow(find, "found array<int>").collect()
    has = np.zeros((len(toxic), len(names)), bool)
    for i, row in enumerate(toxic):
        has[i, row.found] = True
    wanted, chosen = np.full(len(toxic), 3), {}
    letters = np.array([len(n) for n in names])
    while len(names) and len(toxic):
        gain = (wanted > 0).astype(np.int64) @ has
        best = int(np.lexsort((letters, gain))[-1])  # of equal gain, the longest
        if gain[best] < max(3, least_share * len(toxic)):
            break
        name = names[best]
        chosen[name.strip()] = name.endswith(" ")
        wanted = wanted - has[:, best]
        same = [i for i, n in enumerate(names) if n.startswith(name.strip()) or name.startswith(n)]
        has[:, same] = False
    return chosen


def learn_threats(toxic: DataFrame, stems: dict[str, bool]) -> frozenset[str]:
    """Those of `stems` that toxic texts mostly aim at someone: one of the next two words is a target."""
    model = ToxicityModel(stems)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, aimed = Counter(), Counter()
        for batch in batches:
            for text in texts_of(batch):
                words = WORDS.findall(text.lower())
                for i, word in enumerate(words):
                    if stem := model.stem(word):
                        after = [GRAMMAR_WORDS.get(w) for w in words[i + 1 : i + 3]]
                        found[stem] += 1
                        aimed[stem] += TARGET in after and END not in after[: after.index(TARGET)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64()), pa.array([aimed[s] for s in found], pa.int64())], ["stem", "n", "aimed"])

    counts = toxic.select("text").mapInArrow(count, "stem string, n bigint, aimed bigint").groupBy("stem").agg(F.sum("n").alias("n"), F.sum("aimed").alias("aimed"))
    return frozenset(row.stem for row in counts.where("2 * aimed > n").collect())


def clause_counts(docs: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """Columns `keep`, clauses, score for each row of `docs`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                counts = np.array([shared.value.clauses(t) for t in texts_of(block)]).reshape(-1, len(PRIOR))
                yield pa.RecordBatch.from_arrays(
                    [block.column(keep), pa.array(counts.tolist(), pa.list_(pa.int32())), pa.array(shared.value.scores(counts))], [keep, "clauses", "score"]
                )

    return docs.select(keep, "text").mapInArrow(run, f"{keep} {docs.schema[keep].dataType.simpleString()}, clauses array<int>, score double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = 10_000, most_features: int = 4_000) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1), about `most_docs` of them.

    Rows without a text or a label don't count. Without labels, only the given grammar is used.
    """
    chosen = at_most(labels.where("toxic IN (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi"), most_docs)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen.select("doc_id", F.col("toxic").cast("int")), "doc_id")
    stems = learn_insults(rows, most_features)
    model = ToxicityModel(stems, threats=learn_threats(rows.where("toxic = 1"), stems))
    seen = clause_counts(rows, model, "doc_id").select("doc_id", "clauses").join(chosen.select("doc_id", "toxic"), "doc_id").select("clauses", "toxic").collect()
    if not seen:
        return model
    counts, toxic = np.array([row.clauses for row in seen]), np.array([row.toxic for row in seen])
    return ToxicityModel(stems, fit_logistic(np.log1p(counts), toxic, model.weights), model.threats)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns doc_id, clauses (matches of each kind of clause), score: one row for each row of `docs`.

    Null and empty texts have the score of a text without matches.
    """
    return clause_counts(docs, model, "doc_id")
