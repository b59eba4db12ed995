"""Pack documents into training sequences of balanced cost.

A piece of ``n`` tokens that attends only to itself costs ``n`` in the dense layers and a multiple
of ``n * n`` in attention, so full sequences can still differ in compute time. Pieces are therefore
placed longest first, each in the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned into pools of a few hundred sequences. Each pool is thus a
representative sample of the corpus, tokenized and packed independently after a single shuffle.
"""

import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.columns import text_or_empty
from tapeworks.llm.word_encoding import load_encoder
from tapeworks.llm.workers import WorkerResource, map_rows

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT,"
    " sequence_id BIGINT, offset BIGINT, sequence_cost DOUBLE"
)

# Causal attention costs as much as the dense layers at a length of 12 times the model's hidden
# size, assumed here to be 2,048.
ATTENTION_WEIGHT = 1 / (12 * 2048)

_ID_BYTES = 4
_SEQUENCE_IDS_PER_POOL = 2**32
_ENCODER = WorkerResource(load_encoder)


class Placement(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Tokenize and pack documents, returning one ``PIECE_SCHEMA`` row per document piece.

    Each document is encoded as its token ids followed by ``end_id``. A piece holds ``length``
    tokens from ``start``, as little-endian unsigned 32-bit ``ids``, and is placed at ``offset`` in
    a sequence of at most ``capacity`` tokens. Sequence ids are unique but not consecutive. Each
    pool of about ``pool_bytes`` of text needs less than one sequence of padding.

    ``tokenizer_file`` is a ``tokenizers`` file that must be available on every executor. Null or
    empty text encodes to just ``end_id``, a null ``doc_id`` is passed through, and duplicate rows
    are each packed. Ties go to the earlier document and sequence. Other columns are not read.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_pools = math.ceil(total_bytes / pool_bytes)
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    pool_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).cast("int")
    partitioned = texts.select(pool_id.alias("pool"), "doc_id", "text").repartitionById(
        num_partitions, "pool"
    )
    place = partial(balance, capacity=capacity, attention_weight=attention_weight)
    pack = partial(_pack_pool_rows, tokenizer_file, end_id, 2 * pool_bytes, place)
    return map_rows(
        partitioned.sortWithinPartitions("pool", "doc_id", "text"), pack, PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``lengths`` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    grouped = pieces.groupBy("sequence_id", "sequence_cost").agg(
        sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    return grouped.select(
        "sequence_id",
        "sequence_cost",
        ids.alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def balance(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> tuple[list[Placement], list[float]]:
    """Pack documents into the fewest sequences, returning the placements and per-sequence costs.

    A document is split if it exceeds ``capacity`` or no sequence has enough space left. In that
    case, its prefix fills the sequence with the most remaining capacity.
    """
    free_space = np.full(math.ceil(sum(lengths) / capacity), capacity)
    costs = np.zeros(len(free_space))
    pieces = [
        (min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    placements = []
    for remaining, doc_index, start in sorted(pieces, key=lambda piece: -piece[0]):
        while remaining:
            piece_length = min(remaining, int(free_space.max()))
            sequence_index = int(
                np.where(free_space >= piece_length, costs, np.inf).argmin()
            )
            offset = capacity - int(free_space[sequence_index])
            placements.append(
                Placement(doc_index, start, piece_length, sequence_index, offset)
            )
            free_space[sequence_index] -= piece_length
            costs[sequence_index] += piece_length + attention_weight * piece_length**2
            start, remaining = start + piece_length, remaining - piece_length
    return placements, costs.tolist()


def _pack_pool_rows(
    tokenizer_file: str,
    end_id: int,
    batch_bytes: int,
    place: Callable,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    """Yield packed pieces for ``(pool, doc_id, text)`` rows, which must be grouped by pool."""
    end_token = array("I", [end_id]).tobytes()
    with _ENCODER.use(tokenizer_file) as encode:
        for pool_id, pool_rows in groupby(rows, itemgetter(0)):
            base_sequence_id = pool_id * _SEQUENCE_IDS_PER_POOL
            for batch in _split_into_batches(pool_rows, batch_bytes):
                encoded_docs = [encode(text) + end_token for _, _, text in batch]
                lengths = [len(encoded) // _ID_BYTES for encoded in encoded_docs]
                placements, costs = place(lengths)
                for doc_index, start, length, sequence_index, offset in placements:
                    piece = encoded_docs[doc_index][
                        _ID_BYTES * start : _ID_BYTES * (start + length)
                    ]
                    sequence_fields = (
                        base_sequence_id + sequence_index,
                        offset,
                        costs[sequence_index],
                    )
                    yield batch[doc_index][1], start, length, piece, lengths[
                        doc_index
                    ], *sequence_fields
                base_sequence_id += len(costs)


def _split_into_batches(
    rows: Iterator[tuple], batch_bytes: int
) -> Iterator[list[tuple]]:
    """Yield a pool as one batch, or several if duplicate rows or large texts make it oversized."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1]) + 1
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
