import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tapeworks.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)


def shard(docs, shards=4):
    size = F.octet_length("text") + 1
    return assign_shards(
        docs, shards, size=size, group=F.col("text"), tie=F.col("doc_id")
    )


def test_shards_are_balanced_with_contiguous_slots_under_skew(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(3, 30)) for _ in range(3000)]
    rows = (
        with_edge_case_rows([*texts, *texts[:200], *["hot " * 20] * 2000])
        + [(7, "same " * 9)] * 1500
    )
    actual = shard(make_documents_df(spark, rows, clashing=True)).collect()
    assert list(actual[0].asDict()) == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)

    shard_sizes = [0] * 4
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in actual:
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert all(abs(size / (sum(shard_sizes) / 4) - 1) <= 1 / 64 for size in shard_sizes)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards_by_text[text]) == 1 for text in texts)
    assert len(shards_by_text["hot " * 20]) > 1


def test_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = [generate_text(rng, 5) for _ in range(300)] + ["long " * 1000]
    docs = make_documents_df(spark, enumerate(texts)).withColumn(
        "shard", F.lit("stale")
    )
    sharded_df = shard(docs)
    assert sorted(sharded_df.collect()) == sorted(shard(docs.repartition(5)).collect())
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(len(slots))) != []


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        shard(make_documents_df(spark, []), shards=0)
