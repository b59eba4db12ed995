"""Extract the main text of web pages by classifying their text blocks.

A page is split into blocks, and a decision tree classifies each by its word count and link density
and by those of its two neighbours (Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using
Shallow Text Features", 2010). These features alone can't distinguish a one-line paragraph from a
one-line advert, so the tree also uses features from the enclosing markup.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from importlib import resources
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm import decision_tree
from tapeworks.llm.columns import text_or_empty
from tapeworks.llm.html_blocks import Block, split_blocks
from tapeworks.llm.workers import apply_to_batches

# ``zone`` is 1 inside the region marked as the article, -1 outside it, and 0 if none is marked.
FEATURES = (
    "in_furniture",
    "zone",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
)

_MAIN_MARK = "¶"


def extract_main_text(
    pages: DataFrame, tree: decision_tree.Tree | None = None
) -> DataFrame:
    """Add a ``text`` column with one line per ``html`` block that ``tree`` classifies as content.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to one space. The text is empty if the page is null, empty or has no content blocks.
    Each row holds a whole page and is parsed independently, in time linear in its length. ``tree``
    defaults to ``starter_tree()``.
    """
    tree = starter_tree() if tree is None else tree

    def extract_batch(batch: pa.Array) -> pa.Array:
        page_blocks = [
            split_blocks(page.decode(errors="replace")) for page in batch.to_pylist()
        ]
        predictions = iter(
            decision_tree.predict(
                tree, np.vstack(list(map(_extract_features, page_blocks)))
            )
        )
        content_blocks = (compress(blocks, predictions) for blocks in page_blocks)
        texts = ("\n".join(block.text for block in blocks) for blocks in content_blocks)
        return pa.array(texts, pa.string())

    html_bytes = text_or_empty("html").cast("binary")
    return pages.withColumn(
        "text", apply_to_batches(extract_batch, "string", html_bytes)
    )


def fit_block_tree(labelled: DataFrame, max_pages: int = 500) -> decision_tree.Tree:
    """Fit a decision tree on pages with an ``html`` column and the expected ``text``.

    Uses at most ``max_pages`` pages, taking those with the lowest hashes.
    """
    pairs = labelled.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    return _fit(pairs.orderBy(F.xxhash64("html", "text")).take(max_pages))


@cache
def starter_tree() -> decision_tree.Tree:
    """Return the default tree, fitted on the hand-labelled pages in ``labelled_pages.html``."""
    return _fit(load_seed_pages())


def load_seed_pages() -> list[tuple[str, str]]:
    """Load the pages in ``labelled_pages.html`` as ``(html, text)`` pairs."""
    source = (resources.files(__package__) / "labelled_pages.html").read_text(
        encoding="utf-8"
    )
    pages = []
    for page in source.split("<!DOCTYPE html>")[1:]:
        lines = [
            block.text[1:]
            for block in split_blocks(page)
            if block.text[0] == _MAIN_MARK
        ]
        pages.append((page.replace(_MAIN_MARK, ""), "\n".join(lines)))
    return pages


def _fit(pages: Iterable[tuple[str, str]]) -> decision_tree.Tree:
    features, labels = [_extract_features([])], []
    for page, text in pages:
        blocks, expected_lines = split_blocks(page), set(text.split("\n"))
        features.append(_extract_features(blocks))
        labels += [block.text in expected_lines for block in blocks]
    return decision_tree.fit_tree(np.vstack(features), np.array(labels, bool))


def _extract_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build a ``FEATURES`` row per block, padding page edges with 0 words and link density 1."""
    is_boilerplate = [
        block.context.furniture or block.context.framing for block in blocks
    ]
    scores = [block.context.claim for block in blocks]
    max_score = max(
        (score for score, skip in zip(scores, is_boilerplate) if not skip), default=0
    )
    zones = [
        0 if not max_score else 1 if score == max_score else -1 for score in scores
    ]
    stats = np.array(
        [(0, 1), *((block.words, block.link_density) for block in blocks), (0, 1)]
    )
    headings = [block.context.heading for block in blocks]
    return np.column_stack(
        [is_boilerplate, zones, stats[1:-1], stats[:-2], stats[2:], headings]
    )
