"""Homomorphic fingerprints of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the element-wise sum of these
vectors modulo 2**32 (based on Bellare and Micciancio, "A New Paradigm for Collision-free Hashing",
1997). A fingerprint therefore depends on paragraph counts but not on their order, and can be
updated for inserted or deleted paragraphs without reading the rest of the text.

Paragraph vectors have signed 16-bit entries, so the 32-bit lanes can sum tens of thousands of
identical paragraphs, or billions of distinct ones, before they overflow. Until then a fingerprint
is also a random projection of the multiset, which ``fingerprint_similarity`` relies on.

Texts are split into paragraphs on newlines, without normalization. An empty text is one empty
paragraph, and null is treated as empty. The fingerprint of two texts joined by a newline is thus
always the sum of their fingerprints.
"""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.columns import text_or_empty
from tapeworks.llm.workers import apply_to_batches

LANES = 128
_MODULUS = 2**32


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. It depends only on ``text``, so duplicate texts share it."""
    return docs.withColumn("fingerprint", compute_fingerprint(F.col("text")))


def compute_fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a whole text, as an array of ``LANES`` integers."""
    return apply_to_batches(
        _fingerprint_batch, "array<int>", text_or_empty(text).cast("binary")
    )


def insert(fingerprint: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting the text ``paragraphs`` at any position."""
    return _add(fingerprint, compute_fingerprint(paragraphs), sign=1)


def delete(fingerprint: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after deleting ``paragraphs``, which the text must contain."""
    return _add(fingerprint, compute_fingerprint(paragraphs), sign=-1)


def aggregate_fingerprints(df: DataFrame, *keys: str) -> DataFrame:
    """Compute one ``fingerprint`` per group, regardless of how paragraphs are split across rows.

    Useful for comparing two copies of a corpus. Each task pre-aggregates before the shuffle.
    """
    sums = (
        F.sum(F.col("fingerprint")[lane].cast("decimal(28)")) for lane in range(LANES)
    )
    totals = df.groupBy(*keys).agg(F.array(*sums).alias("fingerprint"))
    lanes = F.transform("fingerprint", lambda total: _lane(F.coalesce(total, F.lit(0))))
    return totals.withColumn("fingerprint", lanes)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts, from 0 to 1, using only their fingerprints.

    Returns 1 for equal fingerprints. Otherwise estimates the cosine similarity of the texts'
    paragraph counts, with a standard error of at most 0.09.
    """

    def dot(u: Column, v: Column) -> Column:
        products = F.zip_with(u, v, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string, with eight lowercase hex digits per lane."""
    digits = F.transform(
        fingerprint, lambda lane: F.substring(F.hex(lane + 2 * _MODULUS), 2, 8)
    )
    return F.lower(F.array_join(digits, ""))


def _add(left: Column, right: Column, sign: int) -> Column:
    return F.zip_with(left, right, lambda a, b: _lane(a + sign * b.cast("long")))


def _lane(value: Column) -> Column:
    """Wrap an integer modulo 2**32 into the signed 32-bit range."""
    return (F.pmod(value + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), LANES), np.int64)
    for total, text in zip(sums, texts.to_pylist()):
        for paragraph, count in Counter(text.split(b"\n")).items():
            vector = np.frombuffer(
                hashlib.shake_128(paragraph).digest(2 * LANES), "<i2"
            )
            total += vector if count == 1 else np.int64(count) * vector
    offsets = np.arange(0, sums.size + 1, LANES, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, sums.astype(np.int32).ravel())
