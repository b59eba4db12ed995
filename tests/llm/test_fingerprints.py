import hashlib
import random
import struct

import pytest
from pyspark.sql import functions as F

from tapeworks.llm.fingerprints import (
    LANES,
    delete,
    compute_fingerprint,
    insert,
    fingerprint_similarity,
    to_hex,
    aggregate_fingerprints,
    with_fingerprints,
)
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows


def reference_fingerprint(text):
    digests = (
        hashlib.shake_128(p.encode()).digest(2 * LANES)
        for p in (text or "").split("\n")
    )
    lanes = zip(*(struct.unpack(f"<{LANES}h", digest) for digest in digests))
    return "".join(f"{sum(lane) % 2**32:08x}" for lane in lanes)


def fingerprint_literal(text):
    return compute_fingerprint(F.lit(text))


def test_fingerprint_sums_paragraph_hashes_with_lane_overflow(spark):
    rows = with_edge_case_rows(["a\nb\nb", "b\na\nb", "a\nb", "again\n" * 70_000])
    docs = make_documents_df(spark, rows, clashing=True).withColumn(
        "fingerprint", F.lit("stale")
    )
    actual = (
        with_fingerprints(docs).select("text", to_hex(F.col("fingerprint"))).collect()
    )
    assert len(actual) == len(rows)
    expected = {text: reference_fingerprint(text) for _, text in rows}
    assert dict(actual) == expected
    assert expected["a\nb\nb"] == expected["b\na\nb"] != expected["a\nb"]
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    updated = insert(
        delete(fingerprint_literal("a\nb\nc"), F.lit("c\na")), F.lit("d\nb")
    )
    assert spark.range(1).select(to_hex(updated)).first()[0] == reference_fingerprint(
        "b\nb\nd"
    )


def test_aggregate_fingerprint_is_independent_of_document_boundaries(spark):
    docs = make_documents_df(
        spark, [(1, "a\nb"), (1, "c"), (None, "c\nb"), (None, "a")]
    )
    aggregated_df = aggregate_fingerprints(with_fingerprints(docs), "doc_id")
    actual = aggregated_df.select("doc_id", to_hex(F.col("fingerprint"))).collect()
    assert dict(actual) == dict.fromkeys([1, None], reference_fingerprint("a\nb\nc"))


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    rng = random.Random(1)
    lines = [generate_text(rng, 8) for _ in range(80)]
    baseline = fingerprint_literal("\n".join(lines[:40]))
    shifts = [0, 10, 20, 40]
    columns = [
        fingerprint_similarity(
            baseline, fingerprint_literal("\n".join(lines[shift : shift + 40]))
        )
        for shift in shifts
    ]
    similarities = list(spark.range(1).select(*columns).first())
    assert similarities[0] == 1 and similarities == pytest.approx(
        [1, 0.75, 0.5, 0], abs=0.2
    )
