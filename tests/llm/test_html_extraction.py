"""Test main-text extraction on pages outside the decision tree's training set. The inline pages are synthetic."""

import html
import random
import re
import time

import pytest

from swipewatch.llm.corpus import PAGES
from swipewatch.llm.html_blocks import extract_text_blocks
from swipewatch.llm.html_extraction import (
    load_example_pages,
    fit_block_tree,
    with_main_text,
)
from swipewatch.llm.queries import extract_pages
from swipewatch.sources.tables import literal_table
from tests.llm.support import random_text

LONG = random_text(0, 40)
OTHER = random_text(1, 45)
MENU = '<ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul>'
LAYOUTS = {
    None: "",
    "": "",
    MENU: "",
    f"<header>Site</header>{MENU}<article><h1>Head</h1><p>Hi.<p>Hi.<p>{LONG}<p>End.</article>": (
        f"Head|Hi.|Hi.|{LONG}|End."
    ),
    f'<main><p>{LONG}<div class="ad-slot">{OTHER}</div><p>Last.</main><div id="comments">{OTHER}</div>': (
        f"{LONG}|Last."
    ),
    f"{MENU}<div><h1>Head</h1><p>{LONG}<p>{OTHER}</div>{MENU}<footer>{OTHER}</footer>": f"Head|{LONG}|{OTHER}",
    f'<div class="with-sidebar"><article><h1>Head</h1>{LONG}</article><aside>Tip</aside></div>': f"Head|{LONG}",
    f"<div>{OTHER}</div><article>{LONG}<form>Write to us</form></article><div>{OTHER}</div>": LONG,
    f"<article>{f'<p>{LONG}' * 5_000}": "|".join([LONG] * 5_000),
}


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;amp; &lt;b&gt;&nbsp;&#233;&#x1F600;\n\t c", ["a &amp; <b> é😀 c"]),
        (
            '<script>x="</p><p>no"</script><STYLE>p{}</STYLE>a<!-- <p>no -->b<title>no</title>',
            ["ab"],
        ),
        (
            '<p title="1 > 0">in<b>line</b><br>1 < 2<P>next</div>last',
            ["inline 1 < 2", "next", "last"],
        ),
        (
            '<p hidden>no<p>yes<button>no</button><svg/><div style="display: none">no</div>',
            ["yes"],
        ),
        (f"&#{'9' * 5_000};<p>open<script>never closed", ["\ufffd", "open"]),
    ],
)
def test_extracts_text_blocks(source, blocks):
    assert extract_text_blocks(source)[0] == blocks


def test_parses_malformed_html_in_linear_time():
    rng = random.Random(0)
    tokens = ["<", ">", "</", "<!--", "<a href='", '"', "=", "<p", "<nav>", "</nav>"]
    tokens += ["<article>", "&#", "x", " ", "<![", "<style "]
    start_time = time.perf_counter()
    for source in [
        *("".join(rng.choices(tokens, k=40)) for _ in range(500)),
        *(token * 20_000 for token in tokens),
    ]:
        texts, features = extract_text_blocks(source)
        assert len(texts) == len(features)
    assert time.perf_counter() - start_time < 20


def test_handles_unseen_layouts_and_edge_case_rows(spark):
    tree = fit_block_tree(load_example_pages(spark))
    pages_df = literal_table(
        spark, [(source, "old") for source in LAYOUTS] * 2, "html string, text string"
    )
    results = with_main_text(pages_df, tree).collect()
    assert len(results) == 2 * len(LAYOUTS)
    for page in results:
        assert (page.text, page.n_chars) == (
            LAYOUTS[page.html].replace("|", "\n\n"),
            len(page.text),
        )
    assert with_main_text(pages_df.limit(0), tree).collect() == []


def test_training_labels_determine_extracted_text(spark):
    rows = [(f"{MENU}<p>{LONG}", "One\n\nTwo"), (None, None)]
    links_only_df = literal_table(spark, rows, "html string, main_text string")
    assert (
        with_main_text(links_only_df, fit_block_tree(links_only_df)).first().text
        == "One\n\nTwo"
    )
    assert fit_block_tree(links_only_df.limit(0)) is True


def test_query_extracts_article_text(spark, sample_dir):
    expected = {}
    for page_id, source in PAGES.read(spark, sample_dir, "page_id", "html").collect():
        text_nodes = re.split(
            "<[^>]*>", source[source.index("<article>") : source.index("</article>")]
        )
        expected[page_id] = "\n\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
    assert (
        dict(extract_pages(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
