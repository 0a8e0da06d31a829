"""Test that HTML extraction recovers the article text from synthetic sites."""

import pytest

from registrum.llm.html_extraction import extract_main_text, induce_wrappers
from registrum.llm.support.dom import Page, match_trees
from tests.crosscheck import assert_same_rows
from tests.llm.conftest import INTERNAL_COLUMN_NAMES
from tests.llm.corpora import random_words

PAGES_SCHEMA = "page_id long, url string, html string"


def words(seed, length):
    return " ".join(random_words(seed, length))


def article(seed):
    return [words(f"{seed} {i}", 40 if i else 5) for i in range(3 + seed % 4)]


def marked_page(seed):
    title, *paragraphs = article(seed)
    return f"""<!DOCTYPE html><title>{title}</title><script>x = "</p>";</script>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{words(-seed, 9)}</nav>
        <main><article><header><h1>{title}</h1></header><p>{"<p>".join(paragraphs)}
        <div class="ad top">{words(f"ad {seed}", 20)}</div></article>
        <section id="comments"><article><p>{words(f"comment {seed}", 900)}</article></section>
        </main><footer>&copy; {seed}</footer>"""


def unmarked_page(seed):
    """Build a page without semantic markup. Every third page has an extra banner."""
    title, *paragraphs = article(seed)
    links = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in random_words(-seed, 9)
    )
    return f"""{"<center>Closed today</center>" * (seed % 3 == 0)}
        <div><ul>{links}</ul></div><div><p>{words("terms of use", 600)}</p></div>
        <div><h2>{title}</h2><p>{"</p><p>".join(paragraphs)}</p><p>Tell a friend</p>
        <ul>{links}</ul></div><div>{words(f"teaser {seed}", 12)}</div>"""


def make_site_pages(site_name, render_page, seeds):
    return [
        (seed, f"http://{site_name}.example/{seed}", render_page(seed))
        for seed in seeds
    ]


@pytest.mark.usefixtures("any_scale")
def test_extracts_articles_without_boilerplate(spark):
    rows = [
        *make_site_pages("marked", marked_page, range(1, 9)),
        *make_site_pages("single", marked_page, [9]),
        *make_site_pages("unmarked", unmarked_page, range(10, 40)),
        *make_site_pages("copied", marked_page, [40] * 50 + [41, 42]),
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, [(seed, "\n".join(article(seed))) for seed, *_ in rows])


def test_induced_wrappers_apply_to_unseen_pages(spark):
    training_pages, unseen_pages = (
        make_site_pages("unmarked", unmarked_page, seeds)
        for seeds in (range(1, 9), [99])
    )
    wrappers = induce_wrappers(spark.createDataFrame(training_pages, PAGES_SCHEMA))
    result_df = extract_main_text(
        spark.createDataFrame(unseen_pages, PAGES_SCHEMA), wrappers
    )
    assert result_df.first().text == "\n".join(article(99))


def test_handles_malformed_and_edge_case_pages(spark, with_clutter):
    # This markup is deliberately malformed.
    cases = {
        "<P>a &amp;lt; <B>b</B>c<br>d\t\n&#x1F600;&nbsp;<p> <p>1 < 2": "a &lt; bc d 😀\xa0\n1 < 2",
        '<p title="a>b">one<!-- <p>not</p> --></div></p>two<style>p{': "one\ntwo",
        "<form><h1>Title</h1><p>whole page</p></form><form>search</form>": "Title\nwhole page",
        "<div>" * 5_000 + "deep": "deep",
        "<div>wide</div>" * 5_000: "\n".join(["wide"] * 5_000),
        "<p>" + "long " * 300_000: " ".join(["long"] * 300_000),
        "plain text<a href=": "plain text",
        "": "",
        None: "",
    }
    urls = [None, "no host", *(f"http://{i}.example/" for i in range(len(cases)))]
    pages_df = spark.createDataFrame(
        [(None, *page) for page in zip(urls, cases)] * 2, PAGES_SCHEMA
    )
    result_rows = extract_main_text(with_clutter(pages_df)).collect()
    assert len(result_rows) == 2 * len(cases) and all(
        row.text == cases[row.html] for row in result_rows
    )
    assert all(result_rows[0][name] == f"own {name}" for name in INTERNAL_COLUMN_NAMES)


def test_tree_matching_maximizes_matched_nodes():
    left = Page("<div><h1>a</h1><p>b</div>")
    right = Page("<div><ul><li>menu</ul></div><div><h1>c</h1><h2>d</h2><p>e</div>")
    pairs = match_trees(left.nodes[0].shape(), right.nodes[0].shape())
    assert pairs == [(0, 0), (1, 4), (2, 5), (3, 7)]


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0
