"""Operators on documents against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from probe_analytics.llm import components, exact_dedup
from probe_analytics.llm.bpe import Vocabulary, decode, encode
from probe_analytics.llm.components import connected_components
from probe_analytics.llm.exact_dedup import chunks, exact_duplicates
from probe_analytics.llm.language import fit_language_model, predict_language
from probe_analytics.llm.near_dedup import near_duplicates
from probe_analytics.llm.passages import remove_repeated_passages
from probe_analytics.llm.quality import fit_quality, score_quality
from probe_analytics.llm.toxicity import GRAMMAR, PRIOR, ToxicityModel, fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, part string, id string, band int"


def made_up_texts() -> list[str | None]:
    """Null, empty and blank texts, copies, near copies, shared passages and one very long text."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(pick.choices(words, k=n)) for n in (1, 4, 5, 30, 60, 90, 200, 5000)]
    passage = " ".join(pick.choices(words, k=50))
    near = [re.sub(r"^(\S+ ){%d}\S+" % n, lambda m: m[0] + "X", prose[5]) for n in range(1, 60, 4)]
    shared = [f"{prose[3]} {i} {passage}\n{prose[2]} {i}" for i in range(4)]
    return [None, "", " \n\t", None, *prose, prose[4], prose[4].upper(), prose[6] + " ", *near, *shared, "a b a b " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None, "p", "id", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("most_large", [1000, 5])
def test_exact_duplicates(docs, monkeypatch, most_large):
    monkeypatch.setattr(exact_dedup, "MOST_LARGE", most_large)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in exact_duplicates(docs).collect():
        same = [i for i, t in texts.items() if t == texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("letters, longest", [("abcdefghinorstu", 8), ("абвгдеиклмнопрстуя", 8), ("αβγδεικλμνοπρστυω", 8), ("一二三四五六七八九十百千万人口日月山川田", 2)])
def test_chunks_meet_again_after_an_insertion(spark, letters, longest):
    pick = random.Random(8)
    words = ["".join(pick.choices(letters, k=pick.randint(2, longest))) for _ in range(300)]
    text = ("" if longest == 2 else " ").join(pick.choices(words, k=12_000))
    rows = spark.createDataFrame([(text,), (letters[:7] + text,)], "text string")
    one, other = (row[0] for row in rows.select(chunks(rows.text)).collect())
    assert "".join(one) == text and max(map(len, one)) < 8192
    assert len({*one} & {*other}) > len(one) / 2


def test_near_duplicates(docs):
    sets = {}
    for row in docs.collect():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), smallest[i], smallest[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("crowded", [2, 100_000])
def test_repeated_passages(docs, crowded):
    texts = {r.doc_id: words_of(r.text) for r in docs.collect()}
    seen = Counter(tuple(w[i : i + 20]) for w in texts.values() for i in range(len(w) - 19))
    for row in remove_repeated_passages(docs, 20, crowded=crowded).collect():
        words = texts[row.doc_id]
        gone = {j for i in range(len(words) - 19) if seen[tuple(words[i : i + 20])] > 1 for j in range(i, i + 20)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_passages_without_ids(spark):
    words = [f"w{i}" for i in range(400)]
    common, passage = " ".join(words[:20]), " ".join(words[20:40])
    # the common passage is crowded where another text has the rarer one
    texts = [*[f"{common} {w}" for w in words[50:55]], f"{passage} x", f"{' '.join(words[100:130])} {passage}"]
    rows = [(None if n < 6 else n, text) for n, text in enumerate(texts)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), 20, crowded=2).collect()
    assert sorted(r.kept_text for r in found) == sorted([*words[50:55], "x", " ".join(words[100:130])])
    with pytest.raises(ValueError):
        remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), 40)


def test_tokens_equal_those_of_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), Vocabulary.read(path)
    odd = ["We'll see: Ünï 12½ x²", "a<|endoftext|>B <|startoftext|>", "ΟΔΟΣ İ é é", "a\x1cb 　 c​d", "漢字 😀", "y" * 3000]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*enumerate(odd, 1000)], "doc_id bigint, text string"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for row in decode(encode(rows, words), words).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "node bigint, to bigint")).collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(2, 41)} | {(i, 100) for i in range(101, 130)}


def test_a_pass_over_links_reads_them_few_times(spark, monkeypatch):
    scans, write = [], components.write_table

    def counted(table, name):
        scans.append(table._jdf.queryExecution().executedPlan().toString().count("FileScan parquet"))
        return write(table, name)

    monkeypatch.setattr(components, "write_table", counted)
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)], "node bigint, to bigint")
    assert connected_components(links).count() == 8
    assert 0 < max(scans) <= 8


def test_language(spark):
    known = {"en": "the house and the garden are green", "de": "das haus und der garten sind grün"}
    rows = [(i, t, k) for i, (k, t) in enumerate([*known.items()] * 5)] + [(90, None, "de"), (91, "text", None)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(1, "The gardens"), (2, "Häuser sind"), (3, None), (4, "12 !"), (5, "")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in predict_language(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_a_rare_language_keeps_its_words(spark):
    rows = [(i, f"the house and garden number{'abcdefghij'[i % 10]}", "en") for i in range(2000)] + [(5000 + i, "talo ja puutarha", "fi") for i in range(3)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most_docs=100, most_words=4)
    asked = spark.createDataFrame([(1, "the garden"), (2, "puutarha ja talo")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in predict_language(asked, model).collect()} == {1: "en", 2: "fi"}


def test_toxicity_and_quality_of_documents_not_learned_from(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    learn, rest = docs.where("doc_id % 4 <> 0"), docs.where("doc_id % 4 = 0")
    toxic = score_toxicity(rest, fit_toxicity(learn, labels)).join(labels, "doc_id")
    assert toxic.where("(score >= 0.5) = (toxic = 1)").count() > 0.93 * toxic.count()
    good = score_quality(rest, fit_quality(learn, labels)).join(labels, "doc_id")
    assert good.where("kept = (quality = 1)").count() > 0.97 * good.count()


def test_quality_is_told_by_words_where_texts_have_one_form(spark):
    # made-up texts: good and bad ones differ in their words only
    pick = random.Random(3)
    good, bad = ("river stone maple cloud amber".split(), "bonus click prize deals cheap".split())
    rows = [(i, " ".join(pick.choices(good if i % 2 else bad, k=30)) + ".", i % 2, "xx", "web") for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None, 1, None, None), (501, "", 0, "xx", "web"), (502, "a", 0, None, "web")], "doc_id bigint, text string, quality int, lang string, source string")
    model = fit_quality(docs.where("doc_id < 80"), docs.select("doc_id", "quality"))
    found = {r.doc_id: r.kept for r in score_quality(docs, model).collect()}
    assert len(found) == 123
    assert all(found[i] == (i % 2 == 1) for i in range(80, 120))
    unlabelled = score_quality(docs, fit_quality(docs, docs.where("false").select("doc_id", "quality")))
    assert {r.evidence for r in unlabelled.collect()} == {0.5}
    assert score_quality(docs.where("false"), model).isEmpty()


def test_threats_count_whichever_side_their_target_stands_on():
    # threats made up for the test
    model = ToxicityModel({})
    texts = ["I will kill you.", "You, I say: you I kill", "I will not hurt you", "He said he will kill you", "Kill the process. Thank you"]
    found = [{mark: n for mark, n in zip(PRIOR, model.clauses(t)) if n} for t in texts]
    assert found == [{"th": 1}, {"th": 1}, {"nth": 1}, {"rth": 1}, {"h": 1}]
    assert {*GRAMMAR.marks.values()} == {*PRIOR}
    more = ["I am killing you", "I'll shoot you", "I will find you and stab you", "I can't hurt you", "Don Juan, I'd hurt you"]
    assert [[m for m, n in zip(PRIOR, model.clauses(t)) if n] for t in more] == [["th"], ["th"], ["th"], ["nth"], ["th"]]
    scores = model.scores(np.array([model.clauses(t) for t in texts]))
    assert scores[0] >= 0.5 > scores[2:].max()


def test_threats_are_learned_from_labels(spark):
    # a verb made up for the test, which toxic texts aim at a reader, and an insult of the same kind
    pick = random.Random(6)
    clean = "the garden has some rice and bread for people on long days".split()
    toxic = ["I will grobble you", "soon we grobbled you all", "you snarfet", "what a snarfet you know"]
    rows = [(i, " ".join(pick.choices(clean, k=12)) + ". " + (". ".join(toxic) if i % 3 == 0 else "we are here") + ".", int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert {model.kind("grobbling"), model.kind("grobble")} <= {"threat", None} and model.kind("grobble") == "threat"
    assert model.kind("snarfet") == "insult"
