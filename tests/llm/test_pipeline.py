"""Documents that arrive twice or share an id, made up for the test."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, keep_languages, run
from probe_analytics.sources.sinks import cut_lineage


def test_repeated_rows_and_shared_ids(spark):
    pick = random.Random(3)
    english, german = "the house and garden are green with old trees".split(), "das haus und der garten sind grün mit alten bäumen".split()
    a, b, c = (" ".join(pick.choices(words, k=80)) for words in (english, german, english))
    near = a + " more"
    rows = [(1, a, "en"), (1, a, "en"), (2, b, "de"), (2, c, "en"), (2, near, "en"), (3, b, "de"), (3, b, "de"), (4, c, "en")]
    docs = spark.createDataFrame([(*r, "s") for r in rows + [(n, " ".join(w), k) for n in range(10, 40) for w, k in ((english, "en"), (german, "de"))]], "doc_id bigint, text string, lang string, source string")

    def left(found):
        return sorted((r.doc_id, r.text, r.lang) for r in found.collect() if r.doc_id < 10)

    told = cut_lineage(keep_languages(spark, docs, ""))
    assert left(told) == sorted(rows)
    once = cut_lineage(drop_exact_copies(spark, told, ""))
    assert left(once) == sorted([(1, a, "en"), (2, near, "en"), (3, b, "de"), (4, c, "en")])
    apart = drop_near_copies(spark, once.unionByName(docs.where("doc_id = 2 AND lang = 'de'").limit(1)).where("doc_id <> 3"), "")
    assert [(i, k) for i, _, k in left(apart)] in ([(1, "en"), (2, "de"), (4, "en")], [(2, "de"), (2, "en"), (4, "en")])


EXTRA = ("lang_pred", "text_sha256", "first_text", "near_id", "domain", "n_chars", "other.columns")


@pytest.mark.parametrize("texts", [[], [None, "", "the house and garden", "the house and garden", "das haus und der garten"] + [f"the green trees stand {'old ' * (i % 7)}by house number {i}" for i in range(40)]])
def test_all_stages_on_empty_and_clashing_tables(spark, tmp_path, texts):
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    rows = [(i, text, "de" if text and "haus" in text else "en", f"src{i % 3}", *[f"{c} {i}" for c in EXTRA]) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert {tuple(r[4:]) for r in found.collect()} <= {tuple(r[4:]) for r in rows}
    tokens = run(spark, str(tmp_path)).collect()
    assert bool(tokens) == bool(rows) and all(r.n_tokens > 0 and len(r.ids) == 4 * r.n_tokens for r in tokens)
