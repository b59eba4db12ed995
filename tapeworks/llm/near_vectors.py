"""Near-duplicate embedding detection using spherical-cap filters and exact verification.

Identical vectors are deduplicated and counted. Each vector is decoded to the filters it passes,
which ``routing`` uses as join keys to assign cell members and visitors. Each cell compares its
members with each other and with its visitors by matrix multiplication, and emits only neighbour
counts and enough edges to preserve connectivity. The full list of pairs is therefore never
shuffled, however large a group of duplicates is.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.cap_filters import CapFilters
from tapeworks.llm.columns import compute_digest
from tapeworks.llm.routing import CELL_COLUMNS, assign_cells, partition_by_cell
from tapeworks.llm.tables import Store, working_tables
from tapeworks.llm.workers import apply_to_batches, map_rows
from tapeworks.operators.components import connected_components
from tapeworks.sources.folders import materialize

_COMPARISON_BATCH_SIZE = 256


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    cell_vectors: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if they are a candidate pair and their cosine similarity, in double
    precision, is at least ``threshold``. Pairs exactly at the threshold are found with probability
    ``recall``, and more similar pairs almost always. ``n_links`` counts a row's links,
    ``component_id`` is the minimum id in its connected component, and ``kept`` is true if that is
    the row's own id.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other. Repeated rows count as duplicates.
    A row with a null id is linked as usual but does not determine the component id, and is kept
    only if its component has no non-null id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vector = F.col("embedding")
    digest = F.when(_is_finite_nonzero(vector), compute_digest(vector))
    hashed = vectors.select(
        F.col("vec_id").cast("long"), vector, digest.alias("digest")
    )
    with working_tables(vectors.sparkSession) as store:
        nodes = store(_deduplicate_vectors(hashed))
        count, dimensions = nodes.agg(
            F.count("*"), F.mode(F.size("vector"), True)
        ).first()
        code = CapFilters.for_search(count, dimensions or 0, threshold, recall, seed)
        matches = store(
            _compare_within_cells(
                _join_on_filters(nodes, code, cell_vectors, store), threshold
            )
        )

        valid = hashed.join(store(_summarise_links(nodes, matches, store)), "digest")
        invalid = hashed.filter(F.isnull("digest")).selectExpr("vec_id", "0L", "vec_id")
        result = materialize(
            valid.select("vec_id", "n_links", "component_id").union(invalid)
        )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _deduplicate_vectors(hashed: DataFrame) -> DataFrame:
    """Return each distinct valid vector with its row count (``rows``) and minimum id (``least``).

    ``node`` is a unique identifier. Routing uses the hash ``id`` instead, so that the results don't
    depend on how the table is partitioned.
    """
    return (
        hashed.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("least"),
            F.count("*").alias("rows"),
            F.first("embedding").alias("vector"),
        )
        .withColumns(
            {"id": F.xxhash64("digest"), "node": F.monotonically_increasing_id()}
        )
    )


def _summarise_links(nodes: DataFrame, matches: DataFrame, store: Store) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each vector ``digest``."""
    roots = connected_components(matches.filter(F.isnotnull("other")), "node", "other")
    counts = matches.groupBy("node").agg(F.sum("near").alias("near"))
    linked = store(
        nodes.join(counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .selectExpr(
            "digest", "least", "root", "rows - 1 + coalesce(near, 0) AS n_links"
        )
    )
    component_ids = store(
        linked.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    return linked.join(component_ids, "root").select(
        "digest", "n_links", "component_id"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _join_on_filters(
    nodes: DataFrame, code: CapFilters, cell_vectors: int, store: Store
) -> DataFrame:
    """Route vectors to cells so that each pair sharing a filter is compared exactly once."""
    filters = apply_to_batches(
        partial(_decode, code=code), "array<bigint>", F.col("vector")
    )
    postings = store(
        nodes.select("id", F.lit(1).alias("weight"), F.explode(filters).alias("key"))
    )
    cells = assign_cells(postings, cell_vectors, store)
    cell_postings = store(cells.postings)
    probes = cell_postings.select("key", "id", F.struct(CELL_COLUMNS).alias("home"))
    candidates = probes.join(
        store(cell_postings.select("key", *CELL_COLUMNS).distinct()), "key"
    )
    visitors = (
        candidates.filter(F.struct(CELL_COLUMNS) < F.col("home"))
        .select("id", *CELL_COLUMNS)
        .distinct()
    )
    return partition_by_cell(
        nodes.select("id", "node", "rows", "vector"), cells.homes, visitors
    )


def _decode(vectors: pa.Array, code: CapFilters) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    filters = np.empty((len(vectors), code.passed), np.int64)
    for length in np.unique(lengths).tolist():
        matrix = (
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        filters[lengths == length] = code.decode(_units(matrix))
    offsets = np.arange(0, filters.size + 1, code.passed, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, filters.ravel())


def _units(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or small elements.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compare_within_cells(partitioned: DataFrame, threshold: float) -> DataFrame:
    """Return rows with a ``node`` and either a neighbour count (``near``) or a link (``other``)."""

    def compare_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, cell_rows in groupby(rows, itemgetter(0, 1)):
            for is_visitor, group in groupby(cell_rows, itemgetter(2)):
                entries = (row[-3:] for row in group)
                if is_visitor:
                    while batch := list(islice(entries, _COMPARISON_BATCH_SIZE)):
                        yield from matcher.meet(batch)
                else:
                    members = list(entries)
                    matcher = _CellMatcher(members, threshold)
                    for start in range(1, len(members), _COMPARISON_BATCH_SIZE):
                        yield from matcher.meet(
                            members[start : start + _COMPARISON_BATCH_SIZE],
                            first_member=start,
                        )
            yield from matcher.counts()

    return map_rows(
        partitioned, compare_partition, "node BIGINT, near BIGINT, other BIGINT"
    )


class _CellMatcher:
    """Track neighbour counts and components for a cell's ``(node, rows, vector)`` members."""

    def __init__(self, members: Sequence[tuple], threshold: float):
        self._nodes, self._rows, vectors = map(np.array, zip(*members))
        self._units = _units(vectors)
        self._threshold = threshold
        self._roots = self._nodes.copy()
        self._near = np.zeros(len(members), np.int64)

    def meet(
        self, entries: Sequence[tuple], first_member: int | None = None
    ) -> Iterator[tuple]:
        """Compare visitors with all members, or each member in a batch with earlier members."""
        nodes, row_counts, vectors = map(np.array, zip(*entries))
        is_match = _units(vectors) @ self._units.T >= self._threshold
        if first_member is not None:
            is_match = np.tril(is_match, first_member - 1)
        self._near += row_counts @ is_match
        for i in np.flatnonzero(is_match.any(axis=1)):
            node, matched_roots = int(nodes[i]), np.unique(self._roots[is_match[i]])
            yield node, int(self._rows[is_match[i]].sum()), None
            yield from ((node, None, root) for root in matched_roots.tolist())
            self._roots[np.isin(self._roots, [node, *matched_roots])] = matched_roots[0]

    def counts(self) -> Iterator[tuple]:
        for i in np.flatnonzero(self._near):
            yield int(self._nodes[i]), int(self._near[i]), None
