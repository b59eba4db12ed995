import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tapeworks.llm.divide_skip import InvertedIndex
from tapeworks.llm.jaccard import drop_near_duplicates, similarity_classes
from tests.llm.corpus import (
    find_connected_components,
    apply_random_edits,
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

TOKEN_SETS = st.sets(st.integers(-15, 15), min_size=1, max_size=25)


def shingles(text, words):
    tokens = (text or "").encode().lower().split()
    ngrams = {
        tuple(tokens[i : i + words]) for i in range(max(len(tokens) - words + 1, 1))
    }
    return ngrams - {()}


def brute_force_clusters(rows, words, threshold):
    shingle_sets = [shingles(text, words) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    ]
    return [
        (
            doc_id,
            len(doc_shingles),
            min({rows[i][0] for i in members} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, members in zip(
            rows, shingle_sets, find_connected_components(len(rows), edges)
        )
    ]


@given(
    st.lists(TOKEN_SETS, min_size=1, max_size=20),
    TOKEN_SETS,
    st.integers(1, 12),
    st.data(),
)
def test_search_returns_only_candidates_meeting_min_overlap(
    token_sets, query, min_overlap, data
):
    candidate_mask = [data.draw(st.booleans()) for _ in token_sets]
    index = InvertedIndex([np.array(list(tokens)) for tokens in token_sets])
    actual = list(
        index.search(np.array(list(query)), min_overlap, np.array(candidate_mask))
    )
    overlaps = enumerate(len(tokens & query) for tokens in token_sets)
    assert actual == [
        (i, overlap)
        for i, overlap in overlaps
        if overlap >= min_overlap and candidate_mask[i]
    ]


def test_similarity_classes_match_brute_force_with_small_cells(spark):
    rng = random.Random(1)
    base = generate_text(rng, 80)
    footer = generate_text(rng, 25)
    edit_chain = [generate_text(rng, 60)]
    for _ in range(40):
        edit_chain.append(
            apply_random_edits(rng, edit_chain[-1], rng.choice([1, 1, 1, 2]))
        )
    numbers = [str(number) for number in range(24)]
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(120)),
        *(f"{generate_text(rng, rng.randint(1, 6))} {footer}" for _ in range(60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)),
        *(generate_text(rng, 50) for _ in range(30)),
        *edit_chain,
        # The 17- and 20-shingle sets are exactly at the threshold; the 14-shingle set is below it.
        *(" ".join(numbers[:count]) for count in (17, 20, 23)),
        base.upper(),
        base.replace(" ", "\t\n "),
        *[
            long_text := generate_text(rng, 30_000),
            apply_random_edits(rng, long_text, 100),
            "",
            "",
            None,
        ],
    ]
    rows = with_edge_case_rows(rng.sample(texts, len(texts))) + [(None, base)]
    clusters_df = similarity_classes(
        make_documents_df(spark, rows, clashing=True), 4, 0.85, cell_shingles=400
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        brute_force_clusters(rows, 4, Fraction(17, 20))
    )


def test_drop_near_duplicates_keeps_one_original_row_per_cluster(spark):
    rng = random.Random(2)
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 200)
    rows = [
        (5, text_a),
        (3, apply_random_edits(rng, text_a, 1)),
        (3, text_a),
        (None, text_a),
        (8, text_b),
        (8, text_b),
    ]
    docs = make_documents_df(
        spark, [*rows, (9, ""), (10, ""), (11, None)], clashing=True
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    deduped_rows = deduped_df.collect()
    assert sorted(row.doc_id for row in deduped_rows) == [3, 8, 9, 10, 11]
    assert set(deduped_rows) <= set(docs.collect())
