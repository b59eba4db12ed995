"""The Burrows-Wheeler transform (BWT) of a string collection, built column by column.

Follows Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of
string collections" (2013). The longest common prefix (LCP) array follows Cox et al., "Lightweight
LCP construction for very large collections of strings" (2016). Each iteration extends the suffixes
by one symbol per string, scanning the previous iteration's arrays sequentially and rewriting them
with the new entries inserted. Suffixes are never compared directly.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_ROW_BITS = 32
_ROW_MASK = 2**_ROW_BITS - 1


class CollectionTransform(NamedTuple):
    """BWT and LCP arrays with one row per suffix, ordered lexicographically, then by string index.

    ``symbols`` is the BWT, packed as ``symbol << 32 | row`` for the symbol preceding each row's
    suffix; full-string suffixes have no entry. It is kept sorted, so prepending its i-th symbol to
    that entry's suffix gives the i-th non-empty suffix. ``common`` holds the LCP length between
    each row and the previous one.
    """

    symbols: np.ndarray
    common: np.ndarray


def build_transform(strings: Sequence[bytes]) -> CollectionTransform:
    """Build the BWT of a non-empty collection, in one iteration per byte of its longest string."""
    concatenated = np.frombuffer(b"".join(strings), np.uint8)
    remaining = np.fromiter(map(len, strings), np.int64, len(strings))
    offsets = np.cumsum(remaining)

    # Empty suffixes sort first and never move. ``lcp`` has a trailing sentinel entry.
    num_strings = len(strings)
    inserted_rows = np.arange(num_strings)
    symbols = np.empty(0, np.int64)
    lcp = np.zeros(num_strings + 1, np.min_scalar_type(remaining.max()))
    while len(active := np.flatnonzero(remaining)):
        column = (
            concatenated[offsets[active] - 1].astype(np.int64) << _ROW_BITS
            | inserted_rows[active]
        )
        order = np.argsort(column)
        column = column[order]
        offsets = offsets[active[order]] - 1
        remaining = remaining[active[order]] - 1
        ranks = np.searchsorted(symbols, column) + np.arange(len(column))
        inserted_rows = num_strings + ranks

        is_existing = np.ones(len(lcp) + len(column), bool)
        is_existing[inserted_rows] = False
        symbols = _insert_rows(symbols, is_existing[num_strings:-1], ranks, column)
        changed_ranks = np.concatenate([ranks, ranks[ranks + 1 < len(symbols)] + 1])
        new_lcp = _compute_lcp(symbols, lcp, changed_ranks)
        lcp = _insert_rows(lcp, is_existing, num_strings + changed_ranks, new_lcp)

        # Remap the packed row indices, since the insertions shifted the existing rows.
        rows = symbols & _ROW_MASK
        symbols -= rows
        symbols += np.flatnonzero(is_existing).take(rows, mode="clip")
    return CollectionTransform(symbols, lcp[:-1])


def build_suffix_array(
    transform: CollectionTransform, strings: Sequence[bytes]
) -> np.ndarray:
    """Return the start offset of each row's suffix in the strings joined by one-byte separators."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    lf_mapping = np.full(len(transform.common), -1)
    lf_mapping[transform.symbols & _ROW_MASK] = np.arange(len(strings), len(lf_mapping))
    suffix_array = np.empty_like(lf_mapping)
    rows = np.arange(len(strings))
    offsets = np.cumsum(lengths + 1) - 1
    while len(rows):
        suffix_array[rows] = offsets
        rows = lf_mapping[rows]
        rows, offsets = rows[rows >= 0], offsets[rows >= 0] - 1
    return suffix_array


def find_repeated_windows(strings: Sequence[bytes], length: int) -> np.ndarray:
    """Flag each offset in the joined strings whose ``length``-byte window also occurs earlier.

    Suffixes that share their first ``length`` bytes occupy adjacent rows. Common prefixes stop at
    the end of a string, so matches never cross string boundaries.
    """
    transform = build_transform(strings)
    suffix_array = build_suffix_array(transform, strings)
    is_repeated = np.ones(len(suffix_array), bool)
    is_repeated[
        np.minimum.reduceat(suffix_array, np.flatnonzero(transform.common < length))
    ] = False
    return is_repeated


def _compute_lcp(symbols: np.ndarray, lcp: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Compute the LCP length between each extended suffix in ``ranks`` and its predecessor.

    If both start with the same symbol, this is one plus the minimum LCP over the range between
    their source rows. Otherwise it is zero.
    """
    previous = symbols[ranks - 1]
    current = symbols[ranks]
    matches = np.flatnonzero(
        (ranks > 0) & (previous >> _ROW_BITS == current >> _ROW_BITS)
    )
    # Sort the ranges in descending order so ``reduceat`` does not scan the gaps between them.
    matches = matches[np.argsort(-(previous[matches] & _ROW_MASK))]
    bounds = (
        np.column_stack([previous[matches], current[matches]]).ravel() & _ROW_MASK
    ) + 1
    new_lcp = np.zeros(len(ranks), lcp.dtype)
    new_lcp[matches] = np.minimum.reduceat(lcp, bounds)[::2] + 1
    return new_lcp


def _insert_rows(
    existing: np.ndarray, is_existing: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(is_existing), existing.dtype)
    merged[is_existing] = existing
    merged[rows] = values
    return merged
