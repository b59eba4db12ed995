"""Decode Avro bodies into columns, for tables whose rows use different writer schemas.

A field's offset depends on all preceding fields, which is expensive to compute with built-in
expressions. Instead, Arrow batches are decoded with NumPy, one field at a time across all rows.
"""

import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tapeworks.functions.avro_schema import AvroSchema

# Serialize this module with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GENERIC_FIELDS = (
    "array<struct<name: string, text: binary, whole: bigint, real: double>>"
)
_GENERIC_FIELD_BY_TYPE = {
    "string": "text",
    "boolean": "whole",
    "int": "whole",
    "long": "whole",
    "float": "real",
    "double": "real",
}


def decode_avro_record(
    body: Column,
    schema_id: Column,
    field_mappings: Mapping[AvroSchema, Mapping[str, str]],
    column_types: Mapping[str, str],
) -> Column:
    """Decode a body into a struct of ``column_types``; null for a malformed body or unknown schema.

    ``field_mappings`` gives the field-to-column mapping for each known writer schema. Request
    string fields as ``binary``, since they may not be valid UTF-8.
    """
    mappings_by_id = {
        schema.schema_id: dict(columns) for schema, columns in field_mappings.items()
    }

    def build_struct(writer_id, values, null_mask, struct_type):
        arrays = {
            column: values[field] for field, column in mappings_by_id[writer_id].items()
        }
        return _build_struct_array(arrays, struct_type, null_mask)

    struct_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    return _make_decoder_udf(list(field_mappings), build_struct, struct_ddl)(
        schema_id, body
    )


def decode_avro_fields(
    body: Column, schema_id: Column, writer_schemas: list[AvroSchema]
) -> Column:
    """Decode every field as ``(name, text, whole, real)``; at most one of the last three is set."""
    target_fields = {
        (schema.schema_id, field.name): _GENERIC_FIELD_BY_TYPE.get(field.primitive)
        for schema in writer_schemas
        for field in schema.fields
    }

    def build_list(writer_id, values, null_mask, list_type):
        num_rows, num_fields = len(null_mask), len(values)
        entries = [
            _build_struct_array(
                {
                    "name": pa.repeat(name, num_rows),
                    target_fields[writer_id, name]: column,
                },
                list_type.value_type,
                null_mask,
            )
            for name, column in values.items()
        ]
        by_field = pa.chunked_array(entries, list_type.value_type).combine_chunks()
        by_row = by_field.take(
            np.arange(num_rows * num_fields).reshape(num_fields, num_rows).T.ravel()
        )
        offsets = pa.array(np.arange(num_rows + 1) * num_fields, pa.int32())
        return pa.ListArray.from_arrays(offsets, by_row, type=list_type, mask=null_mask)

    return _make_decoder_udf(writer_schemas, build_list, _GENERIC_FIELDS)(
        schema_id, body
    )


def _make_decoder_udf(
    writer_schemas: list[AvroSchema], build_result: Callable, result_ddl: str
) -> Callable:
    fields_by_id = {schema.schema_id: dict(schema.fields) for schema in writer_schemas}
    spark_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(spark_type)

    def read_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        ids = schema_ids.to_numpy(zero_copy_only=False)
        chunks = [pa.nulls(1, arrow_type)]
        take_indices = np.zeros(len(ids), np.int64)
        offset = 1
        for writer_id in fields_by_id.keys() & set(schema_ids.unique().to_pylist()):
            row_indices = np.flatnonzero(ids == writer_id)
            cursor = _BatchCursor(bodies.take(row_indices))
            values = {
                name: cursor.field(types)
                for name, types in fields_by_id[writer_id].items()
            }
            chunks.append(
                build_result(writer_id, values, pa.array(~cursor.sound), arrow_type)
            )
            take_indices[row_indices] = offset + np.arange(len(row_indices))
            offset += len(row_indices)
        return pa.concat_arrays(chunks).take(take_indices)

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into each decoded-column filter.
    return F.arrow_udf(read_avro, spark_type).asNondeterministic()


def _build_struct_array(
    columns: Mapping, struct_type: pa.StructType, null_mask: pa.Array
) -> pa.Array:
    nulls = pa.nulls(len(null_mask))
    children = [
        columns.get(field.name, nulls).cast(field.type, safe=False)
        for field in struct_type
    ]
    return pa.StructArray.from_arrays(
        children, fields=list(struct_type), mask=null_mask
    )


class _BatchCursor:
    """Track a read offset per body in a batch; ``sound`` is set to false for malformed bodies."""

    def __init__(self, bodies: pa.Array):
        _, offsets, data = bodies.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1)
        self.at, self.end = bounds[:-1], bounds[1:]
        # Pad the buffer so reads past the end of a malformed last row stay in bounds.
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.sound = np.ones(len(bodies), bool)

    def field(self, types: tuple[str, ...]) -> pa.Array:
        avro_type = next((name for name in types if name != "null"), "null")
        present = self.sound.copy()
        if len(types) > 1:
            branch = self._integer(32, present)
            self.sound &= (branch == 0) | (branch == 1)
            present = self.sound & (branch == types.index(avro_type))
        if avro_type in ("string", "bytes"):
            return self._bytes(present)
        if avro_type in ("int", "long"):
            values = self._integer(32 if avro_type == "int" else 64, present)
        elif avro_type in ("float", "double"):
            size = 4 if avro_type == "float" else 8
            byte_indices = self._advance(size * present)[:, None] + np.arange(size)
            values = self.data[byte_indices].view(f"<f{size}").ravel()
        elif avro_type == "boolean":
            byte = self.data[self._advance(present)]
            self.sound &= ~present | (byte <= 1)
            values = byte == 1
        else:
            return pa.nulls(len(present))
        return pa.array(values, mask=~present)

    def _advance(self, sizes: np.ndarray) -> np.ndarray:
        start = self.at
        self.sound &= (sizes >= 0) & (sizes <= self.end - start)
        self.at = start + sizes * self.sound
        return start

    def _integer(self, bits: int, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(present), np.uint64)
        has_more = present & self.sound
        for shift in range(0, bits, 7):
            byte = self.data[self._advance(has_more)] * has_more
            if shift + 7 > bits:
                self.sound &= byte < 1 << (bits - shift)
            zigzag |= (byte & 127).astype(np.uint64) << shift
            has_more = self.sound & (byte > 127)
            if not has_more.any():
                break
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def _bytes(self, present: np.ndarray) -> pa.Array:
        start = self._advance(self._integer(64, present))
        # View the buffer as values alternating with the gaps between them, and keep the values.
        offsets = np.column_stack([start, self.at]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return spans.take(pa.array(np.arange(0, len(offsets), 2), mask=~present))
