"""Token files against the tokenizers library itself, on texts made up for the test."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from probe_analytics.llm import token_files
from probe_analytics.llm.token_files import id_checksums, read_token_files, write_token_files

TEXTS = ["One two, THREE.", None, "", " \n", "naïve ΣΑΣ 漢字 don't it's 12a", "a<|endoftext|>b", "one two\x1cthree\x85four", "word " * 30_000, "One two, THREE."]


@pytest.fixture(scope="module")
def spec() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_files_hold_the_librarys_ids_in_order(spark, spec, tmp_path):
    rows = [(3 * i - 4, text, -1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, text string, part int").repartition(3)
    write_token_files(docs, str(tmp_path / "ids"), spec, end_id=2)
    found = read_token_files(spark, str(tmp_path / "ids"))
    tokenizer, expected, start = Tokenizer.from_str(spec), [], 0
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(tuple(r) for r in found.collect()) == expected
    sums = {r.doc_id: r.ids_crc32 for r in id_checksums(found).collect()}
    assert sums == {doc_id: zlib.crc32(np.array(ids, "<u4").tobytes()) for doc_id, _, _, ids in expected}


def test_repeated_and_missing_document_ids_keep_their_own_ids(spark, spec, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f")], "doc_id bigint, text string")
    write_token_files(docs, str(tmp_path / "ids"), spec, end_id=2)
    found = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 1, 1]
    assert sorted(r.n_tokens for r in found) == [2, 3, 3, 4] and [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found][:-1]]).tolist()


def test_no_documents(spark, spec, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "ids"), spec, end_id=2)
    assert id_checksums(read_token_files(spark, str(tmp_path / "ids"))).collect() == []


def test_files_have_stripes_and_filters_reach_them(spark, spec, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(token_files, "STRIPE_BYTES", 1 << 16)
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat_ws(' ', hash(id), hash(-id), hash(id * 7)) AS text")
    write_token_files(docs.coalesce(2), str(tmp_path / "ids"), spec, end_id=2)
    files = [orc.ORCFile(f) for f in glob.glob(str(tmp_path / "ids" / "*.orc"))]
    assert max(f.nstripes for f in files) > 1
    found = read_token_files(spark, str(tmp_path / "ids")).where("doc_id = 17")
    found.explain("formatted")
    assert "EqualTo(doc_id,17)" in capsys.readouterr().out
    assert [r.doc_id for r in found.collect()] == [17]


def test_workers_keep_what_they_know_from_task_to_task(spark, spec):
    shared = spark.sparkContext.broadcast(token_files.WordEncoder(spec))

    def known_before(_):
        encoder = shared.value
        before = len(encoder.ids)
        encoder.encode("One two one")
        return [(before, len(encoder.ids))]

    sizes = spark.sparkContext.parallelize(range(40), 40).mapPartitions(known_before).collect()
    assert len([before for before, _ in sizes if before == 0]) < 20
    assert {after for _, after in sizes} == {2}  # "One" and "one" are the same to the vocabulary
