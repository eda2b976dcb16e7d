"""Mixing, page texts and neighbour search against results worked out by hand or brute force."""

from __future__ import annotations

import numpy as np

from probe_analytics.llm.html_text import main_text
from probe_analytics.llm.mixing import mixing_plan, select_mixture
from probe_analytics.llm.neighbours import nearest_neighbours


def test_shortages_go_to_siblings_first(spark):
    rows = [(i, 10, "web", "en" if i < 90 else "de") for i in range(100)] + [(100 + i, 10, "books", None) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, tokens bigint, domain string, lang string")
    plan = mixing_plan(docs, ["domain", "lang"], 800, {}, most_epochs=2)
    budgets = {r.path.replace("\x1f", "/"): (r.budget, r.epochs) for r in plan.collect()}
    assert budgets == {"web/de": (200.0, 2), "web/en": (200.0, 0), "books/": (400.0, 0)}
    taken = select_mixture(docs, plan, ["domain", "lang"]).groupBy("domain", "lang").sum("tokens").collect()
    assert {(r[0], r[1]): r[2] for r in taken} == {("web", "de"): 200, ("web", "en"): 200, ("books", None): 400}


def test_main_text_of_pages(spark):
    # made-up pages: one with an article, one truncated, a site whose layout has no names
    article = '<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three<b>!</b><div class="comments">me too</div></article><footer>c</footer>'
    plain = "<div><span>Always the same</span></div><section><p>News {0}</p>" + "<p>more {0}</p>"
    pages = [(1, "http://a.org/1", article), (2, None, None), (3, "http://a.org/2", "<p>cut &lt; off <b"), (4, "x", "")]
    pages += [(10 + i, f"http://b.org/{i}", plain.format(i) + f"<p>and {i}</p>" * (i % 3)) for i in range(6)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [found[i] for i in (1, 2, 3, 4)] == ["A & B\none two\nthree!", "", "cut < off", ""]
    assert found[11] == "News 1\nmore 1\nand 1"


def test_neighbours_of_odd_vectors_and_copies(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.standard_normal(4).tolist() for _ in range(200)] + [[1.0, 2.0, 3.0, 4.0]] * 60
    vectors += [None, [0.0] * 4, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [1.0]]
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id bigint, embedding array<float>")
    x = np.array(vectors[:260], np.float32).astype(float)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 260, 20):
        score = (x * x[q]).sum(1)
        expected += [(q, i) for i in np.lexsort((np.arange(260), -score)) if i != q][:5]
    assert [(r.query_id, r.vec_id) for r in found] == expected
