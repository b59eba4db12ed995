"""Tests for the Avro wire format. All messages, including corrupt ones, are synthetic."""

import itertools
import json
import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tapeworks.functions.avro_read import decode_avro_record
from tapeworks.functions.avro_schema import SPARK_TYPES, AvroSchema
from tapeworks.functions.avro_write import encode_avro_body
from tapeworks.functions.binary import utf8_text
from tapeworks.model import OPPORTUNITY, POSITION, PRICE, TRADE
from tapeworks.operators.messages import (
    decode_archive,
    decode_messages,
    encode_archive,
    encode_messages,
)
from tapeworks.operators.screening import filter_valid, require_fields
from tapeworks.sources.inputs import read_table
from tests import desk
from tests.comparing import assert_same_rows
from tests.desk import avro, body, header, message, trade

TRADE_ROW = trade(0, 0, "AAA", 10.5, "B", 100)

ALL_TYPE_FIELDS = {
    "a": "int",
    "b": "long",
    "c": ["null", "string"],
    "d": "double",
    "e": ["float", "null"],
    "f": "boolean",
    "g": "bytes",
}
AVRO_VALUES_STRATEGY = st.tuples(
    st.integers(-(2**31), 2**31 - 1),
    st.integers(-(2**63), 2**63 - 1),
    st.none() | st.text(max_size=200),
    st.floats(allow_nan=False),
    st.none() | st.floats(width=32, allow_nan=False),
    st.booleans(),
    st.binary(),
)
EXTREME_VALUES = [
    (-(2**31), -(2**63), "", -0.0, -math.inf, False, b""),
    (2**31 - 1, 2**63 - 1, "é" * 9_000, 5e-324, 0.0, True, b"\x00"),
    (64, -65, None, math.inf, None, True, b"\x80" * 64),
]


@pytest.mark.parametrize(
    ("record", "values", "expected"),
    [
        (TRADE, ("AAA", 10.5, "B", 100), "06414141 0000000000002540 0242 c801"),
        (POSITION, ("BBB", 20.0, -5, "x"), "06424242 0000000000003440 09 0278"),
        (
            OPPORTUNITY,
            ("A", 10.0, 10.5, "B", 0),
            "0241 0000000000002440 0000000000002540 0242 00",
        ),
        (PRICE, ("", -math.nan), "00 000000000000f87f"),
    ],
)
def test_encoding_matches_known_bytes(spark, registry, record, values, expected):
    df = spark.createDataFrame([("k", *values)], ["msg_key", *record.columns])
    expected_value = header(record.schema_id) + bytes.fromhex(expected)
    assert encode_messages(df, registry, record).collect() == [(b"k", expected_value)]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(AVRO_VALUES_STRATEGY, max_size=50))
def test_all_primitive_types_round_trip(spark, rows):
    rows = rows + EXTREME_VALUES
    schema = AvroSchema.parse(9, desk.schema_json("Everything", ALL_TYPE_FIELDS))
    spark_types = {field.name: SPARK_TYPES[field.primitive] for field in schema.fields}
    field_mapping = {name: name for name in spark_types}
    df = spark.createDataFrame(
        rows, ", ".join(map(" ".join, spark_types.items()))
    ).coalesce(1)
    decoded_col = decode_avro_record(
        F.col("body"), F.lit(9), {schema: field_mapping}, {**spark_types, "c": "binary"}
    )

    actual = (
        df.select(encode_avro_body(schema, field_mapping).alias("body"))
        .select("body", decoded_col)
        .collect()
    )

    for row, (encoded, decoded) in zip(rows, actual, strict=True):
        assert encoded == b"".join(map(avro, ALL_TYPE_FIELDS.values(), row))
        assert encoded == b"".join(map(avro, ALL_TYPE_FIELDS.values(), decoded))


def test_fingerprints_match_jvm_avro_library(spark):
    jvm_avro = spark._jvm.org.apache.avro
    logical_type_schema = desk.schema_json(
        "other.Name", {"id": {"type": "string", "logicalType": "uuid"}}
    )
    for schema_json in [
        logical_type_schema,
        *(desk.schema_json(*writer) for writer in desk.WRITER_SCHEMAS.values()),
    ]:
        expected = jvm_avro.SchemaNormalization.parsingFingerprint64(
            jvm_avro.Schema.parse(schema_json)
        )
        assert AvroSchema.parse(0, schema_json).fingerprint == struct.pack(
            "<q", expected
        )


def test_schema_resolution_rejects_non_record_nested_and_nullable_schemas(registry):
    nested_schema = desk.schema_json(
        "Trade", {"legs": {"type": "array", "items": "int"}}
    )
    nullable_schema = desk.schema_json(
        "Price", {"symbol": "string", "price": ["null", "double"]}
    )
    for schema_json in (json.dumps("string"), nested_schema, nullable_schema):
        assert not AvroSchema.parse(9, schema_json).resolves_to(
            registry[PRICE.schema_id]
        )


def decode(spark, registry, values, record=TRADE):
    rows = [
        message({**TRADE_ROW, "seq": seq}, msg_value=value)
        for seq, value in enumerate(values)
    ]
    messages_df = desk.make_df(spark, "trade_messages", rows).coalesce(1)
    return decode_messages(messages_df, registry, record).collect()


def test_writer_schemas_resolve_by_field_name(spark, registry):
    schema_ids = [1, desk.REORDERED, desk.EXTENDED, desk.FLOAT_PRICE]
    rows = decode(
        spark,
        registry,
        [
            header(schema_id) + body(schema_id, TRADE_ROW) + b"rest"
            for schema_id in schema_ids
        ],
    )
    assert [row.schema_id for row in rows] == schema_ids
    assert {tuple(row[name] for name in TRADE.columns) for row in rows} == {
        ("AAA", 10.5, "B", 100)
    }


def test_decode_errors_report_reason_and_preserve_payload(spark, registry):
    payload = header(desk.EXTENDED) + body(desk.EXTENDED, TRADE_ROW)
    without_quantity = header(1) + body(desk.NO_QUANTITY, TRADE_ROW)
    expected_reasons = {
        None: "null_value",
        b"\x01" + payload[1:]: "bad_header",
        header(-1): "unknown_schema",
        header(desk.NO_QUANTITY): "incompatible_schema",
        header(desk.LONG_QUANTITY)
        + body(desk.LONG_QUANTITY, TRADE_ROW): "incompatible_schema",
        header(1) + avro("long", -1) + bytes(20): "bad_body",
        header(1) + avro("long", 2**63 - 1) + bytes(20): "bad_body",
        header(1) + b"\x80" * 30: "bad_body",
        without_quantity + avro("long", 2**31): "bad_body",
        payload[:15] + avro("int", 2) + payload[16:]: "bad_body",
        **{
            payload[:length]: "bad_header" if length < 5 else "bad_body"
            for length in range(len(payload))
        },
    }
    rows = decode(spark, registry, expected_reasons)
    assert {row.original.msg_value: row.reason for row in rows} == expected_reasons
    assert {row.symbol for row in rows} == {None}


def test_only_null_value_decodes_as_tombstone(spark, registry):
    rows = decode(spark, registry, [None, b""], POSITION)
    assert [(row.deleted, row.reason) for row in rows] == [
        (True, None),
        (False, "bad_header"),
    ]


def test_incomplete_record_raises_instead_of_encoding_as_tombstone(spark, registry):
    changelog_df = desk.make_df(
        spark, "positions", [desk.position(0, 0, "A", price=None)]
    )
    with pytest.raises(SparkRuntimeException, match="lastTradePrice is required"):
        encode_messages(changelog_df, registry, POSITION).collect()


def test_invalid_utf8_uses_standard_unicode_replacement(spark):
    boundary_bytes = b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"
    sequences = [
        bytes(sequence) for sequence in itertools.product(boundary_bytes, repeat=4)
    ]
    df = spark.createDataFrame([(sequence,) for sequence in sequences], "text binary")
    expected = [(sequence.decode(errors="replace"),) for sequence in sequences]
    assert df.select(utf8_text("text")).collect() == expected


@pytest.mark.parametrize(
    ("table", "record"), [("trades", TRADE), ("positions", POSITION)]
)
def test_message_and_archive_formats_round_trip(
    spark, registry, awkward_data, table, record
):
    valid_df = filter_valid(
        require_fields(read_table(spark, awkward_data, table).drop("deleted"), record)
    )
    messages_df = decode_messages(
        encode_messages(valid_df, registry, record), registry, record
    )
    archive_df = decode_archive(encode_archive(valid_df, registry, record), registry)
    for decoded_df in (messages_df, archive_df):
        assert_same_rows(
            decoded_df.select(*valid_df.columns).toArrow(), valid_df.toArrow()
        )
