import os
import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapeworks.llm.collection_bwt import build_transform, build_suffix_array
from tapeworks.llm.repeats import find_repeats, remaining_bytes, remaining_text
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

STRINGS = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=12).map(bytes)


def brute_force_repeats(rows, length):
    """Return each row's repeated spans and remaining bytes by tracking every window seen so far."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        content = (row[1] or "").encode()
        removed = [False] * len(content)
        for offset in range(len(content) - length + 1):
            if content[offset : offset + length] in seen:
                removed[offset : offset + length] = [True] * length
            seen.add(content[offset : offset + length])
        runs = groupby(range(len(content)), removed.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        remaining = bytes(
            byte for byte, is_removed in zip(content, removed) if not is_removed
        )
        results[row] = [(run[0], run[-1] + 1) for run in removed_runs], remaining
    return [(row[0], *results[row]) for row in rows]


@given(st.lists(STRINGS, min_size=1, max_size=8))
def test_bwt_and_lcp_array_match_naive_suffix_sort(strings):
    suffixes = sorted(
        (
            string[offset:],
            sum(len(s) + 1 for s in strings[:i]) + offset,
            string[:offset][-1:],
        )
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    texts, starts, symbols = zip(*suffixes)
    transform = build_transform(strings)
    assert tuple(build_suffix_array(transform, strings)) == starts
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in zip(texts, texts[1:])]
    assert transform.common.tolist() == [0, *lcp_lengths]
    preceding_symbols = sorted(
        (symbol[0], row) for row, symbol in enumerate(symbols) if symbol
    )
    assert [
        divmod(entry, 2**32) for entry in transform.symbols.tolist()
    ] == preceding_symbols


@pytest.mark.parametrize("length, anchor_reads", [(100, 8), (7, 300)])
def test_repeated_spans_match_brute_force_with_skewed_anchors(
    spark, length, anchor_reads
):
    rng = random.Random(length)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 20)
    long_text = generate_text(rng, 120 * length)
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(25)),
        *(
            f"{generate_text(rng, rng.randint(0, 9))}{boilerplate}{generate_text(rng, 3)}"
            for _ in range(60)
        ),
        *("".join(rng.choices(["ab" * 9, "éa"], k=40)) for _ in range(5)),
        *["x" * count for count in (length - 1, length, length + 1, 3 * length)],
        *[
            base[:60],
            base[60:120],
            base[:60],
            long_text,
            long_text[-4000:] + long_text[32_000:34_000],
        ],
    ]
    rows = with_edge_case_rows([base, "q", *rng.sample(texts, len(texts))])[:-1] + [
        (None, base)
    ]
    rows += [(-1, generate_text(rng, 50 * length))] * 3
    docs = make_documents_df(spark, rows, clashing=True)
    repeats_df = find_repeats(docs, length, anchor_reads=anchor_reads)
    assert repeats_df.columns == [*docs.columns, "repeats"]
    deduped_df = repeats_df.select(
        "doc_id", "repeats", remaining_bytes(F.col("text"), F.col("repeats"))
    )
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, length))


def test_remaining_text_drops_partially_covered_multibyte_characters(spark):
    spans = "array(named_struct('start', 2, 'end', 5))"
    df = spark.sql(f"SELECT 'aé-èb' AS text, {spans} AS repeats")
    text, repeats = F.col("text"), F.col("repeats")
    actual = df.select(
        remaining_bytes(text, repeats), remaining_text(text, repeats)
    ).first()
    assert tuple(actual) == (b"a\xc3\xa8b", "ab")
