"""Encode columns as Avro using built-in expressions, with no extra package or Python worker."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeworks.functions.avro_schema import SPARK_TYPES, AvroSchema, Field


def encode_avro_body(schema: AvroSchema, column_by_field: Mapping[str, str]) -> Column:
    """Encode a row as Avro binary using ``schema``; a null in a required field raises an error."""
    parts = ", ".join(
        _field(field, column_by_field[field.name]) for field in schema.fields
    )
    return F.expr(f"concat({parts})")


def _field(field: Field, column: str) -> str:
    avro_type = field.primitive
    if avro_type == "null":
        return "X''"
    value = _encode_primitive(
        avro_type, f"CAST(`{column}` AS {SPARK_TYPES[avro_type]})"
    )
    if len(field.types) == 1:
        return (
            f"if(`{column}` IS NULL, raise_error('{field.name} is required'), {value})"
        )
    null_tag, value_tag = (
        f"X'{2 * field.types.index(name):02x}'" for name in ("null", avro_type)
    )
    return f"if(`{column}` IS NULL, {null_tag}, concat({value_tag}, {value}))"


def _encode_primitive(avro_type: str, value: str) -> str:
    match avro_type:
        case "string" | "bytes":
            return f"concat({_encode_varint(f'2L * octet_length({value})', 5)}, binary({value}))"
        case "int":
            return _encode_varint(_encode_zigzag(value), 5)
        case "long":
            return _encode_varint(_encode_zigzag(value), 10)
        case "double":
            return _encode_little_endian(
                f"reflect('java.lang.Double', 'doubleToLongBits', {value})", 8
            )
        case "float":
            return _encode_little_endian(
                f"reflect('java.lang.Float', 'floatToIntBits', {value})", 4
            )
        case "boolean":
            return f"unhex(string(int({value})))"
    raise ValueError(f"{avro_type} is not an Avro primitive with a value")


def _encode_zigzag(number: str) -> str:
    return f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"


def _encode_varint(unsigned: str, max_bytes: int) -> str:
    """Build varint SQL: 7 bits per byte, least significant first, high bit as continuation flag."""
    shifted_exprs = [
        f"({unsigned} >>> {7 * byte_index})" for byte_index in range(1, max_bytes)
    ]
    trailing_bytes = ", ".join(
        f"if({shifted} = 0, '', lpad(hex(least({shifted}, {shifted} & 127 | 128)), 2, '0'))"
        for shifted in shifted_exprs
    )
    multibyte_hex = f"concat(hex({unsigned} & 127 | 128), {trailing_bytes})"
    return f"unhex(if({shifted_exprs[0]} = 0, hex({unsigned}), {multibyte_hex}))"


def _encode_little_endian(bits: str, size: int) -> str:
    """Build SQL that encodes ``bits`` as ``size`` little-endian bytes.

    Spark SQL has no bit cast, so callers get the bits from the JDK, which also canonicalizes NaN.
    """
    swapped = f"bigint(reflect('java.lang.Long', 'reverseBytes', bigint({bits})))"
    return f"substring(unhex(lpad(hex({swapped}), 16, '0')), 1, {size})"
