"""Exact substring deduplication using suffix sorting.

A *window* is a substring of the minimum repeat length. Sorting suffixes column by column takes one
step per byte of the longest string, so texts are first split into short, overlapping *reads*. Each
read is a run of windows with the same *anchor*: the minimum-hash substring (minimizer), about a
third of a window long. Identical windows have identical anchors. There are four passes:

1. Count anchors. A read with a unique anchor contains no repeats, so its content is not shuffled.
2. Shuffle the other reads by anchor and stream them from Spark's sorted files in bounded blocks.
   Find each block's repeated windows from its Burrows-Wheeler transform and common prefixes.
3. Resolve skewed anchors, whose reads were salted across several blocks. The first occurrences of
   windows in each block are shuffled by content digest, which distributes them evenly.
4. Merge each document's repeated windows into spans.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.collection_bwt import find_repeated_windows
from tapeworks.llm.columns import (
    wrap_row,
    compute_digest,
    id_sort_key,
    text_or_empty,
    unwrap_row,
)
from tapeworks.llm.tables import Store, working_tables
from tapeworks.llm.workers import apply_to_batches, apply_to_values, map_rows
from tapeworks.sources.folders import materialize

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_FINDINGS_SCHEMA = "rank BIGINT, doc BIGINT, start INT, end INT, undecided BINARY"

# Keep blocks and text batches small enough to fit in the CPU cache.
_READS_PER_BLOCK = 768
_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 2**15
MAX_LENGTH = 2**_POSITION_BITS - _WINDOW_BATCH_SIZE

# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


class _Read(NamedTuple):
    rank: int
    doc: int
    start: int
    content: bytes


def find_repeats(
    docs: DataFrame, length: int = 100, *, anchor_reads: int = 4096
) -> DataFrame:
    """Add ``repeats``: the maximal ``(start, end)`` spans of repeated UTF-8 bytes in each text.

    A byte is repeated if it lies in a substring of ``length`` bytes that also occurs earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Occurrences may overlap
    but never cross document boundaries. Null, empty or shorter texts have no spans.

    Null ids sort last, and different texts with the same id have an arbitrary but deterministic
    order. Rows with the same id and text count as one document and get the same spans.
    ``anchor_reads`` is the approximate maximum number of reads per anchor in a block; it doesn't
    affect the result.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(
            f"the length of a repeat must be from 1 to {MAX_LENGTH}, not {length}"
        )
    doc_key = F.xxhash64(id_sort_key(), text_or_empty())
    texts = docs.select(
        id_sort_key().alias("rank"),
        doc_key.alias("doc"),
        F.col("text").cast("binary").alias("text"),
    ).filter(F.length("text") >= length)

    with working_tables(docs.sparkSession) as store:
        duplicates = store(_find_exact_duplicates(texts, store))
        candidates = _find_shared_anchor_reads(
            texts, duplicates, length, anchor_reads, store
        )
        findings = store(
            _find_repeats_within_blocks(
                _extract_reads(texts, candidates, length), length
            )
        )
        confirmed = findings.filter(F.isnull("undecided")).unionByName(
            _find_repeats_across_blocks(findings)
        )
        spans = materialize(
            _merge_spans(confirmed.select(duplicates.columns).unionByName(duplicates))
        )
    with_spans = wrap_row(docs, doc=doc_key).join(spans, "doc", "left")
    return unwrap_row(
        with_spans, repeats=F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def remaining_bytes(text: Column, repeats: Column) -> Column:
    """Return the bytes of a text outside ``repeats``. Spans may split multi-byte characters."""
    return _remove_spans(text, repeats, b"".join, "binary")


def remaining_text(text: Column, repeats: Column) -> Column:
    """Return the text with ``repeats`` removed, dropping any partially covered characters."""

    def decode_and_join(parts: Iterator[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    return _remove_spans(text, repeats, decode_and_join, "string")


def _remove_spans(
    text: Column, repeats: Column, join_parts, return_type: str
) -> Column:
    def remove(content: bytes, starts: list[int], ends: list[int]):
        return join_parts(
            content[start:end] for start, end in zip([0, *ends], [*starts, None])
        )

    return apply_to_values(
        remove,
        return_type,
        text_or_empty(text).cast("binary"),
        repeats.start,
        repeats.end,
    )


def _find_exact_duplicates(texts: DataFrame, store: Store) -> DataFrame:
    """Return a full-text span for each duplicate of an earlier document. These need no reads."""
    digests = store(
        texts.withColumns(
            {"end": F.length("text"), "digest": compute_digest("text")}
        ).drop("text")
    )
    rank_ranges = digests.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    duplicates = digests.join(
        store(rank_ranges.filter("first < last")), "digest"
    ).filter("rank > first")
    return duplicates.selectExpr("doc", "0 AS start", "end")


def _find_shared_anchor_reads(
    texts: DataFrame,
    duplicates: DataFrame,
    length: int,
    anchor_reads: int,
    store_result: Store,
) -> DataFrame:
    """Return each document's ``reads`` with a non-unique anchor, and each anchor's block count."""
    reads_col = apply_to_batches(
        partial(_list_reads, length=length),
        "array<struct<anchor: bigint, start: int, windows: int>>",
        F.col("text"),
    )
    with working_tables(texts.sparkSession) as store:
        reads = store(texts.select("doc", F.inline(reads_col)))
        counts = reads.groupBy("anchor").count().filter("count > 1")
        num_blocks = F.ceil(F.col("count") / anchor_reads).cast("int")
        shared = reads.join(
            store(counts.select("anchor", num_blocks.alias("blocks"))), "anchor"
        )
        read = F.struct("anchor", "start", "windows", "blocks")
        candidates = shared.repartition("doc").join(duplicates, "doc", "left_anti")
        return store_result(
            candidates.groupBy("doc").agg(F.collect_set(read).alias("reads"))
        )


def _extract_reads(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    reads = texts.join(candidates, "doc").select(
        "rank", "doc", "text", F.inline("reads")
    )
    return reads.select(
        "anchor",
        F.when(F.col("blocks") > 1, F.pmod(F.hash("doc", "start"), "blocks")).alias(
            "block"
        ),
        *("rank", "doc", "start"),
        F.substring("text", F.col("start") + 1, F.col("windows") + length - 1).alias(
            "content"
        ),
    )


def _find_repeats_within_blocks(reads: DataFrame, length: int) -> DataFrame:
    """Return spans that repeat within a block, and the ``undecided`` windows of salted anchors."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        buffer: list[_Read] = []
        for (_, block), group in groupby(rows, itemgetter(0, 1)):
            distinct: dict[bytes, _Read] = {}
            for read in (_Read(*row[2:]) for row in group):
                # Deduplicate reads by content, keeping the first occurrence for suffix sorting.
                if distinct.setdefault(read.content, read) != read:
                    yield read.rank, read.doc, read.start, read.start + len(
                        read.content
                    ), None
            if block is not None:
                yield from _scan_block(
                    list(distinct.values()), length, is_complete=False
                )
            elif len(distinct) > 1:
                # A single read has no repeats, as each window has the anchor at a different offset.
                buffer += distinct.values()
            if len(buffer) >= _READS_PER_BLOCK:
                yield from _scan_block(buffer, length, is_complete=True)
                buffer = []
        if buffer:
            yield from _scan_block(buffer, length, is_complete=True)

    partitioned = reads.repartition("anchor", "block")
    sorted_reads = partitioned.sortWithinPartitions(
        "anchor", "block", "rank", "doc", "start"
    )
    return map_rows(sorted_reads, scan_partition, _FINDINGS_SCHEMA)


def _scan_block(
    reads: Sequence[_Read], length: int, is_complete: bool
) -> Iterator[tuple]:
    """Find a block's repeats by suffix sorting. Each anchor's reads must be in corpus order."""
    is_repeated = find_repeated_windows([read.content for read in reads], length)
    read_offsets = np.cumsum([0, *(len(read.content) + 1 for read in reads)])
    runs = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False)).reshape(
        -1, 2
    )
    read_indices = np.searchsorted(read_offsets, runs[:, 0], side="right") - 1
    for read_index, (run_start, run_end) in zip(
        read_indices.tolist(), (runs - read_offsets[read_indices, None]).tolist()
    ):
        rank, doc, start, _ = reads[read_index]
        yield rank, doc, start + run_start, start + run_end - 1 + length, None
    if is_complete:
        return
    for (rank, doc, start, content), read_offset in zip(reads, read_offsets):
        repeat_mask = is_repeated[read_offset : read_offset + len(content) - length + 1]
        for offset in np.flatnonzero(~repeat_mask).tolist():
            digest = xxhash.xxh3_128_digest(content[offset : offset + length])
            yield rank, doc, start + offset, start + offset + length, digest


def _find_repeats_across_blocks(findings: DataFrame) -> DataFrame:
    """Return the undecided windows that have an earlier occurrence in another block.

    Each block emits a given window as undecided at most once.
    """
    row_number = F.row_number().over(
        Window.partitionBy("undecided").orderBy("rank", "doc", "start")
    )
    undecided = findings.filter(F.isnotnull("undecided"))
    return undecided.withColumn("turn", row_number).filter("turn > 1").drop("turn")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return a sorted array for each document."""
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    run_id = F.count_if("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    grouped = flagged.withColumn("run", run_id).groupBy("doc", "run")
    merged = grouped.agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
    return merged.groupBy("doc").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _list_reads(texts: pa.Array, length: int) -> pa.Array:
    """List each text's reads as (anchor hash, start offset, window count).

    Reads depend only on their own text, so duplicate rows always assign a window to the same read.
    """
    contents = [content or b"" for content in texts.to_pylist()]
    joined = b"".join(contents)
    bounds = np.cumsum([0, *map(len, contents)])
    read_offsets, anchors = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    prev_position = -1
    for offset in range(0, len(joined) - length + 1, _WINDOW_BATCH_SIZE):
        hashes, positions = _compute_anchors(
            joined[offset : offset + _WINDOW_BATCH_SIZE + length - 1], length
        )
        is_read_start = np.diff(positions, prepend=prev_position) != 0
        prev_position = positions[-1] - _WINDOW_BATCH_SIZE
        is_read_start[
            bounds[(bounds >= offset) & (bounds < offset + len(positions))] - offset
        ] = True
        read_offsets.append(offset + np.flatnonzero(is_read_start))
        anchors.append(hashes[positions[is_read_start]])

    read_offsets, anchors = np.concatenate(read_offsets), np.concatenate(anchors)
    text_indices = np.searchsorted(bounds, read_offsets, side="right") - 1
    # A read ends where the next begins, or with the last window that lies within its text.
    remaining_windows = bounds[text_indices + 1] - length + 1 - read_offsets
    window_counts = np.minimum(
        np.diff(read_offsets, append=len(joined)), remaining_windows
    ).astype(np.int32)
    starts = (read_offsets - bounds[text_indices]).astype(np.int32)
    fields = [
        values[window_counts > 0]
        for values in (anchors.view(np.int64), starts, window_counts)
    ]
    reads = pa.StructArray.from_arrays(fields, ["anchor", "start", "windows"])
    list_offsets = np.searchsorted(
        text_indices[window_counts > 0], np.arange(len(bounds))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, reads)


def _compute_anchors(content: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all candidate anchor hashes and the position of each window's leftmost minimum."""
    anchor_length = 2 ** (max(length // 3, 1).bit_length() - 1)
    width = min(anchor_length, 8)
    byte_ngrams = np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=1)
    hashes = _mix_hashes(byte_ngrams.astype(np.uint64))
    while width < anchor_length:
        hashes = _mix_hashes(hashes[:-width] * _HASH_MULTIPLIERS[1] + hashes[width:])
        width *= 2

    position_mask = np.uint64(2**_POSITION_BITS - 1)
    rolling_min = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = length - anchor_length + 1
    while step := min(width, num_candidates - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    return hashes, (rolling_min & position_mask).view(np.int64)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[0]
    return values ^ (values >> np.uint64(32))
