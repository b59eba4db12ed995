import math
from itertools import product

import numpy as np
import pytest

from tapeworks.llm import cap_filters
from tapeworks.llm.cap_filters import CapFilters
from tapeworks.llm.near_vectors import find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, sort_rows

SCHEMA = "vec_id long, embedding array<double>, digest string"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def dedup(spark, rows, **options):
    vectors_df = spark.createDataFrame([(*row, "stale") for row in rows], SCHEMA)
    return find_near_duplicate_vectors(vectors_df, **options).collect()


def test_decode_returns_top_scoring_directions():
    filters = CapFilters(codes=1, blocks=3, codewords=9)
    vectors = normalize_vectors(np.random.default_rng(1).standard_normal((20, 24)))
    codebooks = cap_filters._build_codebooks(filters, 24)[0]
    directions = np.array(
        [
            sum(codewords)
            for codewords in product(*(codebook.T for codebook in codebooks))
        ]
    )
    top_indices = np.argsort(-vectors @ directions.T)[:, : filters.passed]
    assert (filters.decode(vectors) % 9**3 == top_indices).all()


@pytest.mark.parametrize("count", [1000, 1_000_000])
def test_recall_at_threshold_holds_across_dataset_sizes(count):
    rng = np.random.default_rng(2)
    filters = CapFilters.for_search(count, 64, 0.9, recall=0.99)
    vectors = normalize_vectors(rng.standard_normal((500, 64)))
    decoded = filters.decode(vectors), filters.decode(
        make_vectors_at_cosine(rng, vectors, 0.9)
    )
    assert np.mean([not set(a).isdisjoint(b) for a, b in zip(*decoded)]) >= 0.97


def test_link_counts_and_components_match_brute_force_with_small_cells(spark):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.standard_normal((150, 32)))
    dense_cluster = make_vectors_at_cosine(rng, np.tile(base[0], (300, 1)), 0.995)
    chain = [[np.cos(0.25 * i), np.sin(0.25 * i), *[0] * 30] for i in range(9)]
    below_threshold = make_vectors_at_cosine(rng, base[50:], 0.899)
    vectors = np.vstack(
        [
            base,
            dense_cluster,
            chain,
            below_threshold,
            base[:9],
            base[:3],
            5 * base[9:12],
        ]
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, min(c), i == min(c))
        for i, c in enumerate(components)
    ]

    invalid_vectors = 2 * [
        None,
        [],
        [0.0] * 32,
        [math.nan] * 32,
        [math.inf] * 32,
        [None] + [1.0] * 31,
    ]
    expected += [(i, 0, i, True) for i in range(1000, 1000 + len(invalid_vectors))]
    low_dim_rows = [
        (2000, [1e300, 0.0]),
        (2001, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (2002, [1.0]),
    ]
    expected += [(2000, 2, 2000, True), (2001, 2, 2000, False), (None, 2, 2000, False)]
    expected += [(2002, 1, 2002, True)] * 2
    rows = [
        *enumerate(vectors.tolist()),
        *enumerate(invalid_vectors, 1000),
        *low_dim_rows,
        low_dim_rows[-1],
    ]
    assert sort_rows(dedup(spark, rows, cell_vectors=40)) == sort_rows(expected)


def test_finds_nearly_all_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(4)
    vectors = normalize_vectors(rng.standard_normal((400, 64)))
    actual = dedup(
        spark,
        enumerate(
            np.vstack([vectors, make_vectors_at_cosine(rng, vectors, 0.901)]).tolist()
        ),
    )
    assert all(row.component_id in (row.vec_id, row.vec_id - 400) for row in actual)
    assert sum(row.n_links for row in actual) >= 0.97 * 800
