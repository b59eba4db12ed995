"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Every edge (pair of similar sets) is found by a T-occurrence search of an inverted index. The
preceding steps only decide which sets go into each index and which sets probe it:

1. A similar set can be missing only a limited number of a set's shingles, so sets with more unique
   shingles (found in no other text) than that are pruned. Identical texts are deduplicated.
2. With shingles ordered from rare to common, similar sets share one of their first few. These
   prefixes are the keys that ``routing`` uses to partition the sets into cells of bounded size.
3. Each cell is indexed and self-joined, and the edges are merged into connected components.
4. Where a prefix key still spans several cells and components, its sets probe those cells.

A search skips sets that are already in the query's component. The components are thus the same as
with all edges, while a group of near-duplicates takes linear rather than quadratic time.
"""

import sys
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.columns import (
    wrap_row,
    compute_digest,
    id_sort_key,
    text_or_empty,
    unwrap_row,
)
from tapeworks.llm.divide_skip import InvertedIndex
from tapeworks.llm.routing import (
    CELL_COLUMNS,
    CellAssignments,
    assign_cells,
    partition_by_cell,
)
from tapeworks.llm.tables import Store, working_tables
from tapeworks.llm.workers import apply_to_batches, map_rows
from tapeworks.operators.components import connected_components
from tapeworks.sources.folders import materialize

# Step 1 samples enough shingles that an unrelated set is expected to have this many times as many
# unique shingles as ``_max_missing_shingles`` allows.
_PREFILTER_MARGIN = 2

# When a group is split across several cells, about this many of its sets probe them all in step 3.
_BRIDGE_PROBES = 8

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def similarity_classes(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    cell_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds the
    64-bit hashes of its distinct n-grams of ``words`` words; a shorter text is a single shingle.
    Two documents share an edge if their sets' Jaccard similarity is at least ``threshold``.
    ``component_id`` is the minimum ``doc_id`` in the connected component.

    A null or blank text has an empty set and matches nothing. A row with a null id is matched as
    usual, but its id is ignored when choosing ``component_id``. Duplicate rows get equal results,
    and different texts with the same id are separate documents. ``cell_shingles`` limits the size
    of each index and doesn't affect the result.
    """
    clustered = _cluster_documents(docs, words, threshold, cell_shingles)
    return clustered.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    cell_shingles: int = 250_000,
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``similarity_classes``, with all its columns.

    Ties between texts with that id are broken arbitrarily but deterministically.
    """
    canonical_keys = (
        _cluster_documents(docs, words, threshold, cell_shingles)
        .filter("kept")
        .select("doc")
    )
    canonical_rows = wrap_row(docs, doc=_document_key()).join(
        canonical_keys, "doc", "left_semi"
    )
    return unwrap_row(_deduplicate_by_doc(canonical_rows))


def _document_key() -> Column:
    return compute_digest(id_sort_key(), text_or_empty())


def _cluster_documents(
    docs: DataFrame, words: int, threshold: float, cell_shingles: int
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        "doc_id",
        _document_key().alias("doc"),
        compute_digest(text_or_empty()).alias("digest"),
        text_or_empty().cast("binary").alias("text"),
    )
    with working_tables(docs.sparkSession) as store:
        doc_stats, candidates = _prefilter_candidates(texts, words, ratio, store)
        # The candidates grow with the corpus, so always use a sort-merge join, never a broadcast.
        candidate_texts = _deduplicate_by_doc(
            texts.join(candidates.hint("merge"), "doc", "left_semi")
        )
        shingles = _extract_shingles(words, share=Fraction(1)).shingles.alias(
            "shingles"
        )
        sets = store(
            candidate_texts.select(
                "digest", F.monotonically_increasing_id().alias("id"), shingles
            )
        )
        roots = _find_components(sets.drop("digest"), ratio, cell_shingles, store)
        digest_roots = store(sets.join(roots, "id").select("digest", "root"))
        return materialize(
            _assign_component_ids(doc_stats.join(digest_roots, "digest", "left"), store)
        )


def _assign_component_ids(docs: DataFrame, store: Store) -> DataFrame:
    """Label each row with its component's minimum id, and flag the canonical document as ``kept``.

    A text with a null ``root`` is grouped only with its exact duplicates, or not at all if its
    shingle set is empty.
    """
    component_key = (
        F.when(F.isnotnull("root"), compute_digest("root"))
        .when(F.col("n_shingles") > 0, F.col("digest"))
        .otherwise(F.col("doc"))
    )
    members = store(
        docs.select("doc_id", "doc", "n_shingles", component_key.alias("class"))
    )
    canonical = F.min(F.struct(id_sort_key(), "doc")).doc.alias("keeper")
    components = store(
        members.groupBy("class").agg(F.min("doc_id").alias("component_id"), canonical)
    )
    labelled = members.join(components, "class").withColumn(
        "kept", F.expr("doc = keeper")
    )
    return labelled.drop("class", "keeper")


def _deduplicate_by_doc(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per ``doc``."""
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def _max_missing_shingles(size: Column, ratio: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    numerator = size.cast("long") * (ratio.denominator - ratio.numerator)
    return F.call_function("div", numerator, F.lit(ratio.denominator))


def _prefilter_candidates(
    texts: DataFrame, words: int, ratio: Fraction, store_result: Store
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their shingle counts, and one ``doc`` per text that may have a match.

    Only shingles in a fixed hash range are sampled, but the range is the same for all documents.
    A shingle that is unique to one text in the sample is thus unique to it in the corpus, so there
    are no false negatives.
    """
    shingles = _extract_shingles(
        words, min(_PREFILTER_MARGIN * (1 - ratio), Fraction(1))
    )
    with working_tables(texts.sparkSession) as store:
        shingled = texts.select("doc_id", "doc", "digest", F.inline(F.array(shingles)))
        samples = store(shingled).withColumn("owner", F.xxhash64("digest"))
        postings = samples.select("owner", F.explode("shingles").alias("shingle"))
        owner_ranges = postings.groupBy("shingle").agg(
            F.min("owner").alias("owner"), F.max("owner").alias("last")
        )
        unique_counts = (
            owner_ranges.filter("owner = last")
            .groupBy("owner")
            .agg(F.count("*").alias("own"))
        )
        by_text = samples.filter("n_shingles > 0").groupBy(
            "owner", "digest", "n_shingles"
        )
        distinct_texts = by_text.agg(F.min("doc").alias("doc"))
        is_candidate = F.coalesce("own", F.lit(0)) <= _max_missing_shingles(
            F.col("n_shingles"), ratio
        )
        candidates = distinct_texts.join(unique_counts, "owner", "left").filter(
            is_candidate
        )
        return store_result(samples.drop("shingles", "owner")), store_result(
            candidates.select("doc")
        )


def _find_components(
    sets: DataFrame, ratio: Fraction, cell_shingles: int, store: Store
) -> DataFrame:
    """Return ``(id, root)`` for every set that is similar to at least one other."""

    def compute_roots(edges: DataFrame) -> DataFrame:
        return store(
            connected_components(edges, "one", "other").withColumnRenamed("node", "id")
        )

    cells = assign_cells(
        store(_build_prefix_postings(sets, ratio, store)), cell_shingles, store
    )
    singletons = sets.withColumn("root", F.col("id"))
    partitioned = partition_by_cell(
        singletons, cells.homes, _select_bridge_probes(cells, cell_shingles)
    )
    edges = store(_search_cells(partitioned, ratio))
    roots = compute_roots(edges)

    def with_root(df: DataFrame) -> DataFrame:
        return df.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))

    probes = store(_select_remaining_probes(store(with_root(cells.postings)), store))
    if probes.isEmpty():
        return roots
    members = cells.homes.join(
        probes.select(CELL_COLUMNS).distinct(), CELL_COLUMNS, "left_semi"
    )
    new_edges = store(
        _search_cells(partition_by_cell(with_root(sets), members, probes), ratio)
    )
    return roots if new_edges.isEmpty() else compute_roots(new_edges.union(roots))


def _build_prefix_postings(sets: DataFrame, ratio: Fraction, store: Store) -> DataFrame:
    """Build postings for each set's prefix: its ``_max_missing_shingles`` + 1 rarest shingles.

    Shingles that occur in only one set are omitted.
    """
    postings = sets.select(
        "id", F.size("shingles").alias("weight"), F.explode("shingles").alias("key")
    )
    shared = postings.join(
        store(postings.groupBy("key").count().filter("count > 1")), "key"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "key")
    )
    in_prefix = F.col("place") >= F.col("weight") - _max_missing_shingles(
        F.col("weight"), ratio
    )
    return (
        shared.withColumn("place", frequency_rank)
        .filter(in_prefix)
        .drop("place", "count")
    )


def _select_bridge_probes(cells: CellAssignments, cell_shingles: int) -> DataFrame:
    """Sample probes that connect a large group's cells early, so that step 4 needs few probes."""
    bucket = F.pmod(F.xxhash64("id", "leader"), F.col("parts") * cell_shingles)
    cutoff = _BRIDGE_PROBES * F.least("weight", F.lit(cell_shingles))
    sampled = cells.homes.filter((F.col("parts") > 1) & (bucket < cutoff))
    return sampled.withColumn(
        "part", F.explode(F.expr("array_remove(sequence(0, parts - 1), part)"))
    )


def _select_remaining_probes(postings: DataFrame, store: Store) -> DataFrame:
    """Select the cross-cell probes that could still merge two components.

    When components share a prefix key, probing in one direction is enough, so the largest component
    sends no probes.
    """
    component_counts = postings.groupBy("key", "root").count()
    by_key = component_counts.groupBy("key").agg(
        F.max(F.struct("count", "root")).root.alias("largest"),
        F.count("*").alias("classes"),
    )
    unresolved = store(postings.join(store(by_key.filter("classes > 1")), "key"))
    target_cells = unresolved.groupBy("key", *CELL_COLUMNS).agg(
        F.min("root").alias("low"), F.max("root").alias("high")
    )
    source_cell = F.struct(CELL_COLUMNS).alias("home")
    queries = unresolved.filter("root != largest").select(
        "key", "id", "root", source_cell
    )
    probes = queries.join(store(target_cells), "key").filter(
        F.struct(CELL_COLUMNS) != F.col("home")
    )
    return (
        probes.filter("root != low OR root != high")
        .select("id", *CELL_COLUMNS)
        .distinct()
    )


def _search_cells(partitioned: DataFrame, ratio: Fraction) -> DataFrame:
    """Find edges ``(one, other)`` between each cell's similar sets that aren't yet connected."""

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for _, cell_rows in groupby(rows, itemgetter(0, 1)):
            index = None
            for is_probe, group in groupby(cell_rows, itemgetter(2)):
                if not is_probe:
                    index = _CellIndex(*zip(*(row[-2:] for row in group)), ratio)
                    yield from index.inner_links()
                elif index is not None:
                    for *_, shingles, root in group:
                        yield from index.links(shingles, root)

    return map_rows(partitioned, search_partition, "one BIGINT, other BIGINT")


class _CellIndex:
    """Inverted index over a cell's members that tracks each member's current component."""

    def __init__(
        self, sets: tuple[np.ndarray, ...], roots: tuple[int, ...], ratio: Fraction
    ):
        self._sets = sets
        self._roots = np.array(roots)
        self._index = InvertedIndex(sets)
        self._part, self._whole = ratio.as_integer_ratio()

    def inner_links(self) -> Iterator[tuple[int, int]]:
        for i in range(1, len(self._sets)):
            yield from self.links(self._sets[i], int(self._roots[i]), among=i)

    def links(
        self, query: np.ndarray, root: int, among: int = sys.maxsize
    ) -> Iterator[tuple]:
        """Merge the query's component with each one that has a similar set, yielding the edges.

        Only the first ``among`` members are searched.
        """
        sizes, roots = self._index.sizes, self._roots
        min_overlap = -(
            -self._part * (len(query) + sizes) // (self._part + self._whole)
        )
        mask = (roots != root) & (min_overlap <= np.minimum(sizes, len(query)))
        mask[among:] = False
        if not mask.any():
            return
        for member, overlap in self._index.search(
            query, int(min_overlap[mask].min()), mask
        ):
            if overlap >= min_overlap[member]:
                other_root = int(roots[member])
                yield root, other_root
                # Keep the smaller root so edges form star graphs, which merge in few iterations.
                merged = (roots == other_root) | (roots == root)
                root = min(root, other_root)
                roots[merged], mask[merged] = root, False


def _extract_shingles(words: int, share: Fraction) -> Column:
    """Return a text's total ``n_shingles`` and its ``shingles`` in the lowest ``share`` of hashes."""
    batch_fn = partial(
        _shingle_batch, words=words, greatest=np.uint64(int(share * (2**64 - 1)))
    )
    return_type = "struct<n_shingles: bigint, shingles: array<bigint>>"
    return apply_to_batches(batch_fn, return_type, F.col("text"))


def _shingle_batch(texts: pa.Array, words: int, greatest: np.uint64) -> pa.Array:
    sets = [_shingle_set(text, words) for text in texts.to_pylist()]
    sampled = [
        shingles[: np.searchsorted(shingles, greatest, side="right")]
        for shingles in sets
    ]
    offsets = pa.array(accumulate(map(len, sampled), initial=0), pa.int32())
    shingle_lists = pa.ListArray.from_arrays(
        offsets, np.concatenate(sampled).view(np.int64)
    )
    sizes = pa.array(map(len, sets), pa.int64())
    return pa.StructArray.from_arrays(
        [sizes, shingle_lists], ["n_shingles", "shingles"]
    )


def _shingle_set(text: bytes, words: int) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    count = max(len(hashes) - words + 1, 1)
    shingles = hashes[:count]
    for offset in range(1, min(words, len(hashes))):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + count]
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
