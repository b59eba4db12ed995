"""Tests for secret scanning. All passwords, keys and tokens are fake and grant no access."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tapeworks.llm import randomness
from tapeworks.llm.secret_scan import SECRET_KINDS, find_secrets, redact_secrets
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

NON_SECRETS = [
    "internationalisierungsbestrebungen",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "org/docs/latest/api/python3/reference",
    "the-10-best-walks-of-the-year-2024",
    "MAXIMUM_NUMBER_OF_RETRIES_V2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1b2A1b2A1b2A1b2A1b2A1b2A1b2",
    "12345678901234567890123",
    "----------------------------",
]


def reference_secret_spans(text, whole_assignments=False):
    text, group = text or "", 0 if whole_assignments else 2
    candidates = [
        (
            "assign",
            6,
            (
                m.span(group)
                for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            ),
        ),
        ("access", 20, (m.span() for m in re.finditer("AKIA[A-Z0-9]+", text))),
        ("hex", 24, (m.span() for m in re.finditer("[0-9a-f]+", text))),
    ]
    spans = [
        (kind, start, end)
        for kind, min_length, match_spans in candidates
        for start, end in match_spans
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def key(rng, encoding, length):
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd'",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001f600",
        "é",
    ]
    parts += [
        "abc",
        "hunter22",
        "AKIA",
        "MADEUP0123456789",
        "0123456789ab",
        "deadbeefcafe",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    rows = with_edge_case_rows([*texts, "token:token:abcdef", "é token=abcdef " * 5000])
    docs = make_documents_df(spark, rows, clashing=True)
    scanned_df = find_secrets(docs)
    assert scanned_df.columns == [*docs.columns, "secrets"]
    assert not re.search(
        "Python|Exchange", scanned_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = scanned_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == reference_secret_spans(row.text)


def test_detects_standalone_keys_and_ignores_non_secrets(spark):
    rng = random.Random(2)
    encodings = ["upper hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [key(rng, encoding, rng.randint(24, 64)) for encoding in encodings * 50]
    tokens = [*keys, key(rng, "base64", 50_000) + "==", *NON_SECRETS]
    docs = make_documents_df(
        spark, enumerate(f"é {token} {generate_text(rng, 9)}" for token in tokens)
    )
    detected = {
        row.text[span.start : span.end]
        for row in find_secrets(docs).collect()
        for span in row.secrets
    }
    assert detected <= set(tokens) - set(NON_SECRETS)
    assert len(detected) >= 0.97 * len(keys) and tokens[len(keys)] in detected


def test_randomness_tests_are_calibrated_and_detect_their_target_patterns(spark):
    rng = random.Random(3)
    non_random_tokens = {
        "symbols": "".join(rng.choices("3AMeTbpz", k=64)),
        "classes": "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=64)),
        "runs": "".join(map(rng.choice, ["0123ABCDEFGH", "mnopqrstuvwx"] * 32)),
        "serial": "".join(sorted(key(rng, "base62", 64))),
    }
    tokens = [
        *non_random_tokens.values(),
        *(key(rng, "base62", 64) for _ in range(600)),
    ]
    p_values_col = randomness.run_randomness_tests(F.col("text"), F.lit("base62"))
    p_values = dict(
        make_documents_df(spark, enumerate(tokens))
        .select("text", p_values_col)
        .collect()
    )
    for name, token in non_random_tokens.items():
        assert p_values[token][name] < 1e-6
        assert (
            0.01
            < np.mean([p_values[token][name] < 0.05 for token in tokens[4:]])
            < 0.09
        )


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "0123456789abcdef01234567": "[SECRET]",
        '\U0001f600 token = "00000000000000000000000000", é': '\U0001f600 token = "[SECRET]", é',
        "secret=x000000000000000000000000x passwd:hunter22": "secret=[SECRET] passwd:[SECRET]",
    }
    redacted_df = redact_secrets(
        find_secrets(make_documents_df(spark, enumerate(expected)))
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(expected.values())
