"""Repair dead-letter messages that hold a complete record with the wrong framing or field types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.avro_read import decode_avro_fields
from tapeworks.functions.avro_schema import AvroSchema, Field, Registry
from tapeworks.functions.numbers import parse_double, parse_int
from tapeworks.model import RecordType
from tapeworks.operators.messages import SCHEMA_ID_FRAMING, encode_messages
from tapeworks.operators.screening import rejected, mark_rejected

# Maps each reader type to the writer types that can be converted to it.
_CONVERTIBLE_TYPES = {
    "string": {"string"},
    "int": {"int", "long", "string"},
    "double": {"double", "float", "int", "long", "string"},
}


def repair_messages(
    decoded: DataFrame, registry: Registry, record_type: RecordType
) -> DataFrame:
    """Re-encode the rejected messages in ``decoded`` with the schema of ``record_type``.

    An invalid magic byte is ignored if the next four bytes are a registered schema ID. A field of
    the wrong type is converted if it is a long that fits an int, a numeric string, or a non-null
    optional value. Values and schemas are never guessed.

    The result is validated: an unrepairable message keeps its rejection reason and raw bytes. The
    ``fault`` column holds the original rejection reason.
    """
    reader = registry[record_type.schema_id]
    dead_letters = rejected(decoded).selectExpr(
        "topic", "partition_no", "seq", "ts", "original.*", "reason AS fault"
    )
    reframed = F.overlay("msg_value", F.lit(SCHEMA_ID_FRAMING.marker), 1)
    fields = decode_avro_fields(
        SCHEMA_ID_FRAMING.body("_reframed"),
        SCHEMA_ID_FRAMING.registered_id("_reframed", registry),
        [writer for writer in registry.values() if _is_convertible(writer, reader)],
    )
    records = (
        dead_letters.withColumn("_reframed", reframed)
        .withColumn("_fields", fields)
        .withColumns(
            {
                record_type.column_of[field.name]: _convert_field(field)
                for field in reader.fields
            }
        )
        .drop("_reframed", "_fields")
    )
    is_incomplete = F.expr(
        " OR ".join(f"{name} IS NULL" for name in record_type.columns)
    )
    validated = mark_rejected(
        records, F.when(is_incomplete, F.col("fault")), ["msg_key", "msg_value"]
    )
    return encode_messages(validated, registry, record_type)


def _is_convertible(writer: AvroSchema, reader: AvroSchema) -> bool:
    writer_types = {field.name: field.primitive for field in writer.fields or ()}
    return all(
        writer_types.get(field.name) in _CONVERTIBLE_TYPES[field.primitive]
        for field in reader.fields
    )


def _convert_field(field: Field) -> Column:
    """Convert a decoded value to the reader field's type, or to null if conversion fails."""
    decoded_field = F.get(
        F.filter("_fields", lambda entry: entry["name"] == field.name), 0
    )
    text = F.make_valid_utf8(decoded_field["text"].cast("string"))
    match field.primitive:
        case "int":
            return F.coalesce(decoded_field["whole"].try_cast("int"), parse_int(text))
        case "double":
            return F.coalesce(
                decoded_field["real"],
                decoded_field["whole"].cast("double"),
                parse_double(text),
            )
    return text
