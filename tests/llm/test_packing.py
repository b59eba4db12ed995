import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeworks.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER
from tapeworks.llm.packing import assemble_sequences, balance, pack_documents
from tapeworks.llm.word_encoding import load_encoder
from tapeworks.llm.workers import tokenizer_path
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows

library = cache(Tokenizer.from_file)
encoder = cache(load_encoder)


@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 20))
def test_balance_places_each_token_once_using_fewest_sequences(lengths, capacity):
    placements, costs = balance(lengths, capacity, 0.1)
    tokens = sorted(
        (p.document, p.start + i) for p in placements for i in range(p.length)
    )
    assert tokens == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    assert len(costs) == -(-sum(lengths) // capacity)
    for sequence_index in range(len(costs)):
        sequence_placements = [p for p in placements if p.sequence == sequence_index]
        offsets = sorted(
            p.offset + i for p in sequence_placements for i in range(p.length)
        )
        assert offsets == list(range(len(offsets))) and len(offsets) <= capacity


def test_balance_prefers_lowest_cost_over_most_free_capacity():
    placements, costs = balance([8, 5, 4, 1], capacity=10, attention_weight=1)
    assert [p.sequence for p in placements] == [0, 1, 1, 1]
    assert costs == [72, 52]


@settings(max_examples=500, deadline=None)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=255))
    | st.text("aAsÉßµ'.,!1 \n\u030c")
)
def test_per_word_encoding_matches_full_text_encoding(text):
    path = tokenizer_path(PACKING_TOKENIZER)
    token_ids = np.frombuffer(encoder(path)(text.encode()), "<u4").tolist()
    assert token_ids == library(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, BYTE_TOKENIZER])
def test_packed_chunks_match_tokenizer_output(spark, name):
    rng, path = random.Random(1), tokenizer_path(name)
    texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(120)]
    rows = with_edge_case_rows(
        [*texts, generate_text(rng, 20_000), "J\u030c ΟΔΟΣ \u0301a\u2000b\x85c"]
    )
    docs = make_documents_df(spark, rows, clashing=True)
    packed_df = pack_documents(docs, path, capacity=128, end_id=2, pool_bytes=40_000)
    chunks = packed_df.collect()

    tokenizer, expected = library(path), Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(token_ids), i, token) for i, token in enumerate(token_ids)
        )
    assert expected == Counter(
        (chunk.doc_id, chunk.doc_tokens, i, token)
        for chunk in chunks
        for i, token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[c.sequence_id][4 * c.offset :].startswith(c.ids) for c in chunks
    )
    assert max(map(len, sequences.values())) == 4 * 128
    assert expected.total() > 0.98 * 128 * len(sequences)


def test_pack_documents_handles_empty_input(spark):
    path = tokenizer_path(PACKING_TOKENIZER)
    assert (
        pack_documents(
            make_documents_df(spark, []), path, capacity=8, end_id=2
        ).collect()
        == []
    )
