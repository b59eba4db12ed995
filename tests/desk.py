"""Test data for a fictional trading desk. All names, prices and corrupt payloads are synthetic."""

import json
import math
import random
import struct
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapeworks.functions.avro_schema import AvroSchema
from tapeworks.sources.inputs import SCHEMAS, table_path

START = datetime(2025, 3, 3, tzinfo=timezone.utc)

_TRADE_FIELDS = {
    "symbol": "string",
    "price": "double",
    "buySell": "string",
    "quantity": "int",
}
_POSITION_FIELDS = {
    "symbol": "string",
    "lastTradePrice": "double",
    "position": "int",
    "lastTradeTime": "string",
}
_OPPORTUNITY_FIELDS = {
    "symbol": "string",
    "positionPrice": "double",
    "tradePrice": "double",
    "buySell": "string",
    "positionQuantity": "int",
}
_EXTRA_FIELDS = {
    "ticket": "long",
    "note": ["null", "string"],
    "manual": "boolean",
    "tag": "bytes",
}
_EXTRA_VALUES = {
    "ticket": -(2**63),
    "note": None,
    "manual": True,
    "tag": b"\xff",
    "fee": 0.5,
}

REORDERED, EXTENDED, FLOAT_PRICE, NO_QUANTITY, LONG_QUANTITY, EXTENDED_POSITION = range(
    11, 17
)

WRITER_SCHEMAS = {
    1: ("Trade", _TRADE_FIELDS),
    2: ("Position", _POSITION_FIELDS),
    3: ("Opportunity", _OPPORTUNITY_FIELDS),
    4: ("Price", {"symbol": "string", "price": "double"}),
    REORDERED: ("Trade", dict(reversed(_TRADE_FIELDS.items()))),
    EXTENDED: ("Trade", {**_EXTRA_FIELDS, **_TRADE_FIELDS, "fee": ["float", "null"]}),
    FLOAT_PRICE: ("Trade", {**_TRADE_FIELDS, "price": "float"}),
    NO_QUANTITY: (
        "Trade",
        {name: kind for name, kind in _TRADE_FIELDS.items() if name != "quantity"},
    ),
    LONG_QUANTITY: ("Trade", {**_TRADE_FIELDS, "quantity": "long"}),
    EXTENDED_POSITION: ("Position", {**_POSITION_FIELDS, **_EXTRA_FIELDS}),
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def trade(seq, seconds, key, price=10.0, side="B", quantity=1, **overrides) -> dict:
    fields = {"symbol": key, "price": price, "buy_sell": side, "quantity": quantity}
    return {
        "partition_no": 0,
        "seq": seq,
        "ts": at(seconds),
        "msg_key": key,
        **fields,
        **overrides,
    }


def position(seq, seconds, key, price=10.0, quantity=1, **overrides) -> dict:
    fields = {"symbol": key, "last_trade_price": price, "position_qty": quantity}
    defaults = {"deleted": False, "last_trade_time": "x"}
    return {**tombstone(seq, seconds, key), **defaults, **fields, **overrides}


def tombstone(seq, seconds, key) -> dict:
    return {
        "partition_no": 0,
        "seq": seq,
        "ts": at(seconds),
        "msg_key": key,
        "deleted": True,
    }


def schema_json(name: str, fields: dict) -> str:
    avro_fields = [
        {"name": field, "type": kind, "doc": "A field."}
        for field, kind in fields.items()
    ]
    return json.dumps(
        {"type": "record", "name": name, "namespace": "made.up", "fields": avro_fields}
    )


def avro(kind, value) -> bytes:
    """Encode a value as Avro binary using a simple, unoptimized reference implementation."""
    if isinstance(kind, list):
        branch = next(
            i for i, name in enumerate(kind) if (name == "null") == (value is None)
        )
        return avro("int", branch) + avro(kind[branch], value)
    if kind in ("string", "bytes"):
        data = value.encode() if isinstance(value, str) else value
        return avro("long", len(data)) + data
    if kind in ("int", "long"):
        zigzag = 2 * value if value >= 0 else -2 * value - 1
        data = []
        while zigzag > 127:
            data.append(zigzag % 128 + 128)
            zigzag //= 128
        return bytes([*data, zigzag])
    struct_formats = {"double": "<d", "float": "<f", "boolean": "?"}
    return b"" if kind == "null" else struct.pack(struct_formats[kind], value)


def body(schema_id: int, row: dict) -> bytes:
    """Encode a synthetic trade or position using one of the ``WRITER_SCHEMAS``."""
    price = row.get("price", row.get("last_trade_price"))
    quantity = row.get("quantity", row.get("position_qty"))
    values = {
        **_EXTRA_VALUES,
        **dict.fromkeys(
            ["price", "lastTradePrice", "positionPrice", "tradePrice"], price
        ),
        **dict.fromkeys(["quantity", "position", "positionQuantity"], quantity),
        "buySell": row.get("buy_sell"),
        "lastTradeTime": row.get("last_trade_time", ""),
        **row,
    }
    return b"".join(
        avro(kind, values[name]) for name, kind in WRITER_SCHEMAS[schema_id][1].items()
    )


def header(schema_id: int) -> bytes:
    return struct.pack(">bi", 0, schema_id)


def message(row: dict, schema_id: int | None = None, **overrides) -> dict:
    """Serialize a synthetic trade or position as a raw message."""
    topic, reader_schema_id = ("positions", 2) if "deleted" in row else ("trades", 1)
    writer_schema_id = schema_id or reader_schema_id
    return {
        "topic": topic,
        **{name: row[name] for name in ("partition_no", "seq", "ts")},
        "msg_key": None if row["msg_key"] is None else row["msg_key"].encode(),
        "msg_value": (
            None
            if row.get("deleted")
            else header(writer_schema_id) + body(writer_schema_id, row)
        ),
        **overrides,
    }


def table(name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows,
        pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns),
    )


def make_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(table(name, rows))


def add(data_dir, name: str, rows: list[dict]) -> None:
    """Atomically add one file to a table, as a producer would."""
    folder = Path(table_path(data_dir, name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, rows), folder / "_incoming")
    (folder / "_incoming").rename(folder / f"{uuid.uuid4().hex}.parquet")


def write(data_dir, files: int = 1, **tables: list[dict]) -> str:
    """Write all tables (empty by default), distributing rows round-robin across ``files`` files."""
    registry = [
        {
            "schema_id": schema_id,
            "subject": name,
            "version_no": 1,
            "schema_json": schema_json(name, fields),
        }
        for schema_id, (name, fields) in WRITER_SCHEMAS.items()
    ]
    for name in SCHEMAS:
        rows = {"writer_schemas": registry, **tables}.get(name, [])
        for part in range(files):
            add(data_dir, name, rows[part::files])
    return str(data_dir)


def generate_edge_case_tables(seed: int, size: int = 900) -> dict[str, list[dict]]:
    """Generate random logs dominated by edge cases.

    One hot key has a third of the rows. Offsets repeat across partitions, even within a key.
    Timestamps tie, arrive out of order and fall on boundaries. Values include duplicates, nulls
    and extremes.
    """
    rng = random.Random(seed)
    trades, positions = _generate_logs(rng, size, null_share=0.03)
    raw_trades, raw_positions = _generate_logs(rng, size // 2, null_share=0)
    return {
        "trades": trades,
        "positions": positions,
        "trade_messages": _messages(rng, raw_trades, [1] * 8 + [4, *range(11, 16)]),
        "position_messages": _messages(
            rng, raw_positions, [2] * 8 + [4, EXTENDED_POSITION]
        ),
        "record_archive": _generate_archive(rng, raw_trades),
        "trade_drafts": _generate_drafts(rng, trades),
        "offset_commits": [
            {
                "commit_id": commit_id,
                "app_name": rng.choice(["router", "Router", "pricer"]),
                "partition_no": rng.choice([0, 1, 7]),
                "next_seq": rng.randrange(size // 2),
                "committed_at": START,
            }
            for commit_id in range(30)
        ],
    }


_NAMES = ["HOT"] * 5 + ["A", "A", "a", "A ", "", "é", "é", "\U0001f4c8", "Ｂ" * 70]
_PRICES = [10.0] * 6 + [
    9.5,
    10.5,
    10.6,
    4.0,
    5.0,
    20.0,
    25.5,
    0.1,
    0.0,
    -1.0,
    math.nan,
    math.inf,
]
_SIDES = ["B"] * 6 + ["S"] * 3 + ["b", " buy ", "B ", "", "Ｂ"]
_QUANTITIES = [5] * 6 + [1, 64, 10_000, 10_001, -10_001, 0, 2**31 - 1, -(2**31)]
_DAY_OFFSETS = [0, 6, 14, 15.5, 16, 18, 20.99999, 21, 22, 24.5, 25]
_SECOND_OFFSETS = [
    0,
    0,
    1e-6,
    2,
    2.000001,
    14,
    16,
    30,
    299.999999,
    300,
    302,
    600,
    602.5,
    3600,
    7200,
]
_NUMERIC_STRINGS = [
    "1",
    " 12 ",
    "+5",
    "-0",
    "007",
    ".5",
    "12.",
    "1E-3",
    "1e999",
    str(2**31),
    str(-(2**31)),
]
_NON_NUMERIC_STRINGS = [
    None,
    "",
    ".",
    "1e",
    "12,5",
    "12.5d",
    "NaN",
    "\t1",
    "1\n",
    "１",
    "9" * 500 + "x",
]


def _generate_logs(
    rng: random.Random, size: int, null_share: float
) -> tuple[list[dict], list[dict]]:
    def choose_or_null(choices):
        return None if rng.random() < null_share else rng.choice(choices)

    def generate_log(count, keys, generate_fields):
        event_times = sorted(
            rng.choice(_DAY_OFFSETS) * 86_400 + rng.choice(_SECOND_OFFSETS)
            for _ in range(count)
        )
        rows, offsets = [], [0, 0, 0]
        for seconds in event_times:
            key = rng.choice(keys)
            row = {
                "partition_no": rng.randrange(3),
                "ts": at(
                    rng.choice(event_times[: len(rows) + 9])
                    if rng.random() < 0.2
                    else seconds
                ),
                "msg_key": key,
                "symbol": choose_or_null([key or "A"] * 200 + _NAMES),
                **generate_fields(),
            }
            row = dict(rng.choice(rows[-30:])) if rows and rng.random() < 0.05 else row
            offsets[row["partition_no"]] += rng.choice([1, 1, 1, 3])
            rows.append({**row, "seq": offsets[row["partition_no"]]})
        return rng.sample(rows, len(rows))

    def generate_trade_fields():
        return {
            "price": choose_or_null(_PRICES),
            "buy_sell": choose_or_null(_SIDES),
            "quantity": choose_or_null(_QUANTITIES),
        }

    def generate_position_fields():
        return {
            "deleted": rng.random() < 0.2,
            "last_trade_price": choose_or_null(_PRICES),
            "position_qty": choose_or_null(_QUANTITIES),
            "last_trade_time": choose_or_null(["", "noon"]),
        }

    return (
        generate_log(size, [*_NAMES, None, "NEVER HELD"], generate_trade_fields),
        generate_log(
            size // 3, [*_NAMES, None, "NEVER TRADED"], generate_position_fields
        ),
    )


def _corrupt_value(
    rng: random.Random, value: bytes | None, header_size: int
) -> bytes | None:
    if value is None or rng.random() > 0.15:
        return value
    header_bytes = value[:header_size]
    body_bytes = value[header_size:]
    return rng.choice(
        [
            None,
            b"",
            b'{"made": "up"}',
            value + b"padding",
            value[: rng.randrange(len(value))],
            header_bytes[:-4] + b"\xff\xff\xff\xff" + body_bytes,
            header_bytes + avro("long", -3) + body_bytes,
            header_bytes + avro("long", 2**62) + body_bytes,
            value.replace(b"HOT", b"\xe2\x82T"),
        ]
    )


def _messages(
    rng: random.Random, rows: list[dict], schema_ids: list[int]
) -> list[dict]:
    messages = []
    for row in rows:
        raw_message = message(
            {**row, "note": rng.choice([None, "n"])}, rng.choice(schema_ids)
        )
        raw_message["msg_value"] = _corrupt_value(rng, raw_message["msg_value"], 5)
        if rng.random() < 0.05:
            raw_message["msg_key"] = rng.choice([b"A\xff", b"A\xfe", b"\xed\xa0\x80"])
        messages += [raw_message] * rng.choice([1] * 9 + [3])
    return messages


def _generate_archive(rng: random.Random, rows: list[dict]) -> list[dict]:
    records = []
    for archive_id, row in enumerate(rows):
        schema_id = rng.choice(list(WRITER_SCHEMAS))
        fingerprint = AvroSchema.parse(
            schema_id, schema_json(*WRITER_SCHEMAS[schema_id])
        ).fingerprint
        payload = _corrupt_value(
            rng, b"\xc3\x01" + fingerprint + body(schema_id, row), 10
        )
        records += [{**row, "archive_id": archive_id, "payload": payload}] * rng.choice(
            [1] * 9 + [2]
        )
    return records


def _generate_drafts(rng: random.Random, trades: list[dict]) -> list[dict]:
    raw_values = _NUMERIC_STRINGS + _NON_NUMERIC_STRINGS
    return [
        {
            **row,
            "draft_id": row["seq"],
            "price": rng.choice(raw_values),
            "quantity": rng.choice(raw_values),
        }
        for row in trades
    ]
