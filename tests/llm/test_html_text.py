"""The main text of web pages, on pages made up for the tests."""

from __future__ import annotations

import pytest

from probe_analytics.llm.html_text import main_text


def texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


NAV = "<nav><a href='/'>Home</a></nav>"


@pytest.mark.parametrize(
    "html",
    [
        f"<html><body class='has-sidebar'>{NAV}<article><p>Text</p></article></body></html>",
        f"<body><div class='layout with-sidebar'>{NAV}<article><p>Text<div class='share'>Share</div></article></div></body>",
        f"<body><div class='layout with-sidebar'>{NAV}<div><p>Text</p></div><div class='share'>Share</div></div></body>",
        f"<html><head><title>Title</title><meta charset='utf-8'><body>{NAV}<p>Text</p></body></html>",
        "<head><title>Title</title><p>Text</p>",
        "<head><title>Title</title>Text",
        f"<body><form id='page'>{NAV}<main><p>Text</p></main></form></body>",
    ],
)
def test_marks_on_wrappers_and_open_heads_leave_the_text(spark, html):
    assert texts(spark, [("http://a.example/1", html)]) == ["Text"]


def story(i: int) -> str:
    return "".join(f"<p>Story {i} part {n}</p>" for n in range(1 + i % 3))


def lines(i: int) -> str:
    return "\n".join(f"Story {i} part {n}" for n in range(1 + i % 3))


def test_the_site_decides_inside_and_outside_articles(spark):
    teasers = "<article class='card'><p>Read our best stories</p></article>"
    cards = [("http://cards.example/", f"<body>{NAV}<div class='body'>{story(i)}</div>{teasers}</body>") for i in range(8)]
    offers = [("http://offers.example/", f"<body><main>{story(i)}<p>Order now</p><div>All rights reserved</div></main></body>") for i in range(8)]
    single = [("http://single.example/", f"<body><div>{story(2)}</div><article>More</article></body>")]
    found = texts(spark, cards + offers + single)
    assert found[:8] == [lines(i) for i in range(8)]
    assert found[8:16] == [lines(i) for i in range(8)]
    assert found[16] == lines(2) + "\nMore"


def test_copies_of_a_page_leave_the_texts_of_a_site(spark):
    pages = [("http://copies.example/", f"<body><div class='body'>Story {max(i, 12)}</div></body>") for i in range(20)]
    assert texts(spark, pages) == [f"Story {max(i, 12)}" for i in range(20)]


@pytest.mark.parametrize("pages", [3, 8])
def test_recurring_headings_and_items_of_articles_stay(spark, pages):
    recipe = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>salt</li><li>herb {0}</li></ul><h2>Method</h2><p>Cook for {0} minutes</p></article>"
    found = texts(spark, [("http://recipes.example/", f"<body>{NAV}{recipe.format(i)}</body>") for i in range(pages)])
    assert found == [f"Dish {i}\nIngredients\nsalt\nherb {i}\nMethod\nCook for {i} minutes" for i in range(pages)]


def test_wrappers_that_articles_repeat_go(spark):
    box = "<div class='box'><h3>About us</h3><p>We cook since 1990</p></div>"
    pages = [("http://boxes.example/", f"<body><article><h2>Method</h2><div><h3>Step</h3><p>Cook for {i} minutes</p></div>{box}</article></body>") for i in range(8)]
    assert texts(spark, pages) == [f"Method\nStep\nCook for {i} minutes" for i in range(8)]
