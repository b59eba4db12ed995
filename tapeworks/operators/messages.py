"""Convert between framed Avro messages and typed rows, in batch or streaming DataFrames.

Headers are validated with built-in expressions, and only bodies go to the Arrow reader. Nothing
here shuffles. Invalid rows are marked (see ``screening``) with the first applicable reason among
``null_value``, ``bad_header``, ``unknown_schema``, ``incompatible_schema`` and ``bad_body``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.avro_read import decode_avro_fields, decode_avro_record
from tapeworks.functions.avro_schema import SPARK_TYPES, AvroSchema, Registry
from tapeworks.functions.avro_write import encode_avro_body
from tapeworks.functions.binary import utf8_text
from tapeworks.model import RECORD_TYPES, RecordType
from tapeworks.operators.screening import mark_rejected


@dataclass(frozen=True)
class Framing:
    """A header format that identifies the writer schema: magic bytes, then a fixed-size tag."""

    marker: bytes
    tag_size: int
    tag: Callable[[AvroSchema], bytes | None]

    @property
    def header_size(self) -> int:
        return len(self.marker) + self.tag_size

    def has_header(self, value_col: str) -> Column:
        return F.expr(
            f"length({value_col}) >= {self.header_size}"
            f" AND substring({value_col}, 1, {len(self.marker)}) = X'{self.marker.hex()}'"
        )

    def registered_id(self, value_col: str, registry: Registry) -> Column:
        """Return the header's schema ID, or null for an invalid header or unregistered schema."""
        ids = {self.tag(schema): schema.schema_id for schema in registry.values()}
        entries = ", ".join(
            f"X'{(self.marker + tag).hex()}', {ids[tag]}L" for tag in ids if tag
        )
        if not entries:
            return F.lit(None).cast("bigint")
        return F.expr(
            f"try_element_at(map({entries}), substring({value_col}, 1, {self.header_size}))"
        )

    def body(self, value_col: str) -> Column:
        return F.expr(f"substring({value_col}, {self.header_size + 1})")


def _encode_schema_id(schema: AvroSchema) -> bytes | None:
    fits_int32 = -(2**31) <= schema.schema_id < 2**31
    return schema.schema_id.to_bytes(4, "big", signed=True) if fits_int32 else None


SCHEMA_ID_FRAMING = Framing(b"\x00", 4, _encode_schema_id)
SINGLE_OBJECT_FRAMING = Framing(b"\xc3\x01", 8, lambda schema: schema.fingerprint)


def extract_schema_id(value_col: str = "msg_value") -> Column:
    """Extract the signed ID from a schema ID header, whether or not it is registered."""
    unsigned = f"bigint(conv(hex(substring({value_col}, 2, 4)), 16, 10))"
    return F.expr(f"shiftright(shiftleft({unsigned}, 32), 32)")


def decode_messages(
    messages_df: DataFrame, registry: Registry, record_type: RecordType
) -> DataFrame:
    """Decode ``msg_value`` into ``schema_id`` and the ``record_type`` columns, and the key to text.

    Each writer schema is resolved to the reader schema by field name. If the record type
    ``has_tombstones``, a null value is valid and is flagged in an added ``deleted`` column.
    """
    df = _decode(
        messages_df,
        "msg_value",
        SCHEMA_ID_FRAMING,
        registry,
        dict.fromkeys(registry, record_type),
    )
    reason = F.col("reason")
    if record_type.has_tombstones:
        df = df.withColumn("deleted", F.isnull("msg_value"))
        reason = F.expr("if(deleted, NULL, reason)")
    validated_df = mark_rejected(df, reason, ["msg_key", "msg_value"])
    return validated_df.withColumn("msg_key", utf8_text("msg_key")).drop("msg_value")


def decode_archive(
    archive_df: DataFrame,
    registry: Registry,
    record_types: Sequence[RecordType] = RECORD_TYPES,
) -> DataFrame:
    """Decode each single-object ``payload`` into its ``record_type`` and that type's columns.

    A writer schema is resolved to the record type whose schema has the same record name.
    """
    by_name = {
        registry[record_type.schema_id].name: record_type
        for record_type in record_types
    }
    target_types = {
        key: by_name[schema.name]
        for key, schema in registry.items()
        if schema.name in by_name
    }
    entries = ", ".join(
        f"{key}L, '{record_type.name}'" for key, record_type in target_types.items()
    )
    df = _decode(archive_df, "payload", SINGLE_OBJECT_FRAMING, registry, target_types)
    return (
        mark_rejected(df, F.col("reason"), ["payload"])
        .withColumn("record_type", F.expr(f"try_element_at(map({entries}), schema_id)"))
        .drop("payload")
    )


def decode_fields(messages_df: DataFrame, registry: Registry) -> DataFrame:
    """Explode each message into one row per field, using only its writer schema.

    The value is in ``text_value``, ``long_value`` or ``double_value``, according to its type.
    Messages that can't be decoded produce no rows.
    """
    writer_schemas = [
        schema for schema in registry.values() if schema.fields is not None
    ]
    fields = decode_avro_fields(
        SCHEMA_ID_FRAMING.body("msg_value"), F.col("schema_id"), writer_schemas
    )
    return (
        messages_df.withColumn(
            "schema_id", SCHEMA_ID_FRAMING.registered_id("msg_value", registry)
        )
        .withColumn("_fields", fields)
        .withColumn("_field", F.explode("_fields"))
        .select(
            *(name for name in messages_df.columns if name != "msg_value"),
            "schema_id",
            F.col("_field.name").alias("field_name"),
            utf8_text("_field.text").alias("text_value"),
            F.col("_field.whole").alias("long_value"),
            F.col("_field.real").alias("double_value"),
        )
    )


def encode_messages(
    df: DataFrame, registry: Registry, record_type: RecordType
) -> DataFrame:
    """Encode the ``record_type`` columns into a framed ``msg_value``, and cast the key to binary.

    Tombstones (``deleted``) and rejected rows get a null value. Any other row with a missing
    field fails the job, since a null value would delete its key downstream.
    """
    encoded_df = _encode(df, "msg_value", SCHEMA_ID_FRAMING, registry, record_type)
    return encoded_df.withColumn("msg_key", F.col("msg_key").cast("binary"))


def upgrade_messages(
    messages_df: DataFrame, registry: Registry, record_type: RecordType
) -> DataFrame:
    """Re-encode each value with the ``record_type`` schema, preserving keys byte for byte."""
    decoded_df = decode_messages(
        messages_df.withColumn("_key", F.col("msg_key")), registry, record_type
    )
    encoded_df = encode_messages(decoded_df, registry, record_type)
    return encoded_df.withColumn("msg_key", F.col("_key")).drop("_key", "schema_id")


def encode_archive(
    df: DataFrame, registry: Registry, record_type: RecordType
) -> DataFrame:
    """Replace the record's columns with its ``record_type`` and a single-object ``payload``."""
    encoded_df = _encode(df, "payload", SINGLE_OBJECT_FRAMING, registry, record_type)
    return encoded_df.withColumn("record_type", F.lit(record_type.name))


def _encode(
    df: DataFrame,
    value_col: str,
    framing: Framing,
    registry: Registry,
    record_type: RecordType,
) -> DataFrame:
    schema = registry[record_type.schema_id]
    header = F.lit(framing.marker + framing.tag(schema))
    framed = F.concat(header, encode_avro_body(schema, record_type.column_of))
    for flag_col, has_record in {
        "deleted": "NOT deleted",
        "reason": "reason IS NULL",
    }.items():
        if flag_col in df.columns:
            framed = F.when(F.expr(has_record), framed)
    return df.withColumn(value_col, framed).drop(*record_type.columns, "deleted")


def _decode(
    df: DataFrame,
    value_col: str,
    framing: Framing,
    registry: Registry,
    target_types: Mapping[int, RecordType],
) -> DataFrame:
    """Add ``schema_id``, ``reason`` and the columns of each writer schema's target record type."""
    column_types = {
        record_type.column_of[field.name]: SPARK_TYPES[field.primitive]
        for record_type in target_types.values()
        for field in registry[record_type.schema_id].fields
    }
    writer_columns = {
        registry[schema_id]: record_type.column_of
        for schema_id, record_type in target_types.items()
        if registry[schema_id].resolves_to(registry[record_type.schema_id])
    }
    wire_types = {
        name: "binary" if dtype == "string" else dtype
        for name, dtype in column_types.items()
    }
    columns = {
        name: (utf8_text if dtype == "string" else F.col)(f"_record.`{name}`")
        for name, dtype in column_types.items()
    }
    reason = (
        F.when(F.isnotnull("_record"), None)
        .when(F.isnull(value_col), "null_value")
        .when(~framing.has_header(value_col), "bad_header")
        .when(F.isnull("schema_id"), "unknown_schema")
        .when(
            F.col("schema_id").isin([schema.schema_id for schema in writer_columns]),
            "bad_body",
        )
        .otherwise("incompatible_schema")
    )
    record = decode_avro_record(
        framing.body(value_col), F.col("schema_id"), writer_columns, wire_types
    )
    return (
        df.withColumn("schema_id", framing.registered_id(value_col, registry))
        .withColumn("_record", record)
        .withColumns({**columns, "reason": reason})
        .drop("_record")
    )
