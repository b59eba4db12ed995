import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeworks.llm import bpe
from tapeworks.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER
from tapeworks.llm.workers import tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

# U+0558 is a letter only in Unicode versions newer than the one the tokenizers library uses.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'",
    "s",
    "'ll",
    "a",
    "aa",
    "0",
    "00",
    "-",
]
EDGE_CASE_FRAGMENTS += [
    "=",
    ".",
    "é",
    "\u0558",
    "中",
    "\U0001f600",
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return bpe._Encoder(path)


@settings(max_examples=500, deadline=None)
@given(
    text=st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)
def test_encode_matches_reference_tokenizer(encoder, library, text):
    ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_documents_round_trip_without_truncation(spark, path, library):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            generate_text(rng, 30_000),
            generate_text(rng, 5000).replace(" ", ""),
            "a" * 9999,
        ]
    )
    docs = make_documents_df(spark, rows, clashing=True)
    round_trip_df = bpe.encode_and_decode(docs, path)
    assert round_trip_df.columns == [*docs.columns, "ids", "decoded"]
    actual_rows = round_trip_df.collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    two_step_df = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    assert sort_rows(two_step_df.collect()) == sort_rows(actual_rows)


def test_decode_matches_reference_tokenizer(spark, path, library):
    rng = random.Random(2)
    candidate_ids = [
        *range(256),
        50_256,
        50_257,
        99_999,
        *rng.sample(range(50_000), 100),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 12)) for _ in range(600)]
    edge_cases = [None, [None, -1, 64]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists + edge_cases], "ids array<int>"
    )
    decoded = [
        row.decoded for row in bpe.decode_ids(ids_df.coalesce(1), path).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode_texts(
            make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
        )
