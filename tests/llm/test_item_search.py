"""Ranked search for known items against scoring every pair, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from probe_analytics.llm import item_search
from probe_analytics.llm.item_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list, items: list, k: int) -> list[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_every_item_gets_its_best_documents(spark, monkeypatch):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcÉé", k=pick.randint(1, 3))) for _ in range(60)]
    texts = [None, "", "-- !", "É", "x" * 50_000, *(" ".join(pick.choices(words, k=pick.choice([3, 20, 400]))) for _ in range(200))]
    docs = list(enumerate(texts + texts[100:130]))  # copies have equal scores
    items = [(i, ", ".join(pick.choices(words, k=12)).upper()) for i in range(30)] + [(30, None), (31, "..."), (32, "unheard")]
    monkeypatch.setattr(item_search, "ITEM_BLOCK_BYTES", 300)  # several passes
    monkeypatch.setattr(item_search, "TASKS_MERGED", 2)
    corpus = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id bigint, text string, item_id int, score int").repartition(7)
    found = rank_documents(corpus, spark.createDataFrame([(*item, 0) for item in items + items[:3]], "item_id bigint, text string, doc_id int"), k=5)
    assert sorted(tuple(r) for r in found.collect()) == ranked(docs, items, 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert len(rank_documents(docs, items).collect()) == 1
