"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import time

import numpy as np
import pytest

from tapeworks.llm import decision_tree
from tapeworks.llm.html_blocks import split_blocks
from tapeworks.llm.html_text import extract_main_text, fit_block_tree

LONG_SENTENCE = "A sentence of a good many words, such as one finds in the body of an article, and no link."

# None of these pages are in the decision tree's training set.
HELD_OUT_CASES = {
    None: "",
    "": "",
    "<script>only()</script>": "",
    f"""<head><title>Tab</title><style>p{{}}</style><script>x = "</p>";</script></head>
    <nav><a href=/>Home</a></nav><!-- <p>old --><div class="ad">{LONG_SENTENCE}</div>
    <article><h1>Fish &amp; chips</h1><p><b>Yes.<br><p>Two\n  lines<br>here</article>
    <footer>&copy; Someone""": "Fish & chips\nYes.\nTwo lines here",
    f"""<body class="has-sidebar"><form><div id="siteHeader">Site</div><main><h1>Title</h1>
    <p>{LONG_SENTENCE}<aside>{LONG_SENTENCE}</aside><p hidden>Unseen<p>The <a href=x>end</a> of it.</main>
    <div class="user-comments"><p>{LONG_SENTENCE}</div></form>""": f"Title\n{LONG_SENTENCE}\nThe end of it.",
    f"""<div><a href=1>One</a> <a href=2>Two</a></div><h2>Plain page</h2><p>{LONG_SENTENCE}<p>{LONG_SENTENCE}
    <p><a href=3>Next page</a>""": f"Plain page\n{LONG_SENTENCE}\n{LONG_SENTENCE}",
    f"""<div class="cookie-banner">{LONG_SENTENCE}</div><div class="entry-content"><p>{LONG_SENTENCE}<p class=ad>Buy
    <p>Short.<ul><li><a href=1>Other story</a></ul></div><div>Legal</div>""": f"{LONG_SENTENCE}\nShort.",
    f"<article>{f'<p>{LONG_SENTENCE}' * 20_000}<p>Last.</article>": f"{LONG_SENTENCE}\n"
    * 20_000
    + "Last.",
}


def run_extraction(spark, pages, tree=None):
    pages_df = spark.createDataFrame(
        [(page, "stale") for page in pages], "html string, text string"
    )
    return extract_main_text(pages_df, tree).collect()


def test_extracts_full_article_from_held_out_pages(spark):
    actual = run_extraction(spark, [*HELD_OUT_CASES, ""])
    assert dict(actual) == HELD_OUT_CASES and len(actual) == len(HELD_OUT_CASES) + 1
    assert run_extraction(spark, []) == []


def test_fit_block_tree_learns_from_labelled_pages(spark):
    pages = [
        (f"<h1>Heading {i}</h1><p>{LONG_SENTENCE}", f"Heading {i}") for i in range(9)
    ]
    labelled_df = spark.createDataFrame(
        [*pages, (None, None)], "html string, text string"
    )
    tree = fit_block_tree(labelled_df, max_pages=6)
    assert (
        run_extraction(spark, [f"<h1>New one</h1><p>{LONG_SENTENCE}"], tree)[0].text
        == "New one"
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("a<i>b</i>c <span>d</span>", ["abc d"]),
        ("1 < 2 &lt;p&gt; &amp;lt; &#x41;&#66; &am &amp", ["1 < 2 <p> &lt; AB &am &"]),
        (
            "<P title='a > b' data-x=it's>one<DIV>two</div>three",
            ["one", "two", "three"],
        ),
        ("kept<script>never closed<p>lost", ["kept"]),
        ("<svg/>kept<svg><text>lost</text></svg></b></table>too", ["kept", "too"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_split_blocks_matches_browser_parsing(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", '<a b="x>', "<!--", "<div>", "</p>", "<li><b>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.thread_time()
    split_blocks(unit * 50_000)
    assert time.thread_time() - start_time < 5


def test_decision_tree_learns_two_feature_boundary():
    features = np.random.default_rng(1).random((600, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    tree = decision_tree.fit_tree(features[:400], labels[:400])
    assert (decision_tree.predict(tree, features[400:]) == labels[400:]).mean() > 0.97
