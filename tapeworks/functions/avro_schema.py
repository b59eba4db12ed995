"""Parsing, fingerprinting and compatibility checks for flat Avro record schemas."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# Mapping from Avro primitive types to Spark SQL types.
SPARK_TYPES = {
    "null": "void",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}

_WIDEN_TO_DOUBLE = {("int",), ("long",), ("float",)}

# Polynomial and initial value of CRC-64-AVRO, from the Avro specification.
_CRC64 = 0xC15D213AA4D7A795


class Field(NamedTuple):
    """A field of one primitive type, or a union of null and one primitive."""

    name: str
    types: tuple[str, ...]

    @property
    def primitive(self) -> str:
        return next(
            (avro_type for avro_type in self.types if avro_type != "null"), "null"
        )


@dataclass(frozen=True)
class AvroSchema:
    """A registered schema. ``fields`` is None unless it is a flat record of primitives."""

    schema_id: int
    full_name: str
    fields: tuple[Field, ...] | None

    @classmethod
    def parse(cls, schema_id: int, schema_json: str) -> "AvroSchema":
        spec = json.loads(schema_json)
        if not isinstance(spec, dict) or spec.get("type") != "record":
            return cls(schema_id, "", None)
        name = spec["name"]
        namespace = spec.get("namespace")
        full_name = f"{namespace}.{name}" if namespace and "." not in name else name
        fields = tuple(
            Field(item["name"], _type_names(item["type"])) for item in spec["fields"]
        )
        return cls(schema_id, full_name, fields if all(map(_is_flat, fields)) else None)

    @property
    def name(self) -> str:
        return self.full_name.rpartition(".")[2]

    @property
    def fingerprint(self) -> bytes | None:
        """The little-endian CRC-64-AVRO of a flat record's Parsing Canonical Form."""
        if self.fields is None:
            return None
        fields = [
            {"name": name, "type": types if len(types) > 1 else types[0]}
            for name, types in self.fields
        ]
        canonical_form = {"name": self.full_name, "type": "record", "fields": fields}
        crc = _CRC64
        for byte in json.dumps(
            canonical_form, separators=(",", ":"), ensure_ascii=False
        ).encode():
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (_CRC64 if crc & 1 else 0)
        return crc.to_bytes(8, "little")

    def resolves_to(self, reader_schema: "AvroSchema") -> bool:
        """Return whether every ``reader_schema`` field has a compatible field of the same name."""
        writer_types = dict(self.fields or ())
        return all(
            writer_types.get(name) == types
            or (types == ("double",) and writer_types.get(name) in _WIDEN_TO_DOUBLE)
            for name, types in reader_schema.fields
        )


Registry = Mapping[int, AvroSchema]


def _type_names(type_spec: str | dict | list) -> tuple[str, ...]:
    if isinstance(type_spec, dict):
        return _type_names(type_spec["type"])
    if isinstance(type_spec, list):
        names = tuple(name for branch in type_spec for name in _type_names(branch))
        return names if len(names) == 2 and "null" in names else ("union",)
    return (type_spec,)


def _is_flat(field: Field) -> bool:
    return all(avro_type in SPARK_TYPES for avro_type in field.types)
