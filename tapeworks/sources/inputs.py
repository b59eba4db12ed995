"""Batch and streaming readers for the trading desk's input tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapeworks.functions.avro_schema import AvroSchema, Registry
from tapeworks.session import get_batch_bytes, collect_bounded
from tapeworks.sources.folders import Folder

_LOG_SCHEMA = "partition_no BIGINT, seq BIGINT, ts TIMESTAMP"

MESSAGE_SCHEMA = f"topic STRING, {_LOG_SCHEMA}, msg_key BINARY, msg_value BINARY"

SCHEMAS = {
    "trades": f"{_LOG_SCHEMA}, msg_key STRING, symbol STRING, price DOUBLE, buy_sell STRING, quantity INT",
    "positions": (
        f"{_LOG_SCHEMA}, msg_key STRING, deleted BOOLEAN, symbol STRING, last_trade_price DOUBLE,"
        " position_qty INT, last_trade_time STRING"
    ),
    "trade_messages": MESSAGE_SCHEMA,
    "position_messages": MESSAGE_SCHEMA,
    "writer_schemas": "schema_id BIGINT, subject STRING, version_no INT, schema_json STRING",
    "record_archive": "archive_id BIGINT, ts TIMESTAMP, msg_key STRING, payload BINARY",
    "trade_drafts": (
        "draft_id BIGINT, ts TIMESTAMP, msg_key STRING, symbol STRING, price STRING,"
        " buy_sell STRING, quantity STRING"
    ),
    "offset_commits": (
        "commit_id BIGINT, app_name STRING, partition_no BIGINT, next_seq BIGINT,"
        " committed_at TIMESTAMP"
    ),
}

MAX_SCHEMAS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream a table's existing files, followed by new files as they arrive.

    The backlog is read oldest first in size-limited micro-batches, unless ``at_once`` is set.
    """
    options = {} if at_once else get_batch_limit_options(spark)
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name], **options)


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return the file source options that limit the size of each micro-batch."""
    return {"maxBytesPerTrigger": str(get_batch_bytes(spark))}


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream a Parquet directory or file, passing ``options`` to Spark's file source."""
    if Folder(spark, path).is_file():
        # The file source rejects a single file path but accepts a glob matching only that file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    return parse_registry(read_table(spark, data_dir, "writer_schemas"))


def parse_registry(writer_schemas: DataFrame) -> Registry:
    """Parse a schema registry table into Avro schemas keyed by schema ID."""
    schemas_df = writer_schemas.select("schema_id", "schema_json")
    rows = collect_bounded(schemas_df, MAX_SCHEMAS, "schemas")
    return {
        schema_id: AvroSchema.parse(schema_id, text) for schema_id, text in sorted(rows)
    }


class LiveRegistry:
    """A cached schema registry that picks up schemas added while a job is running."""

    def __init__(self, table: Folder):
        self._table, self._loaded = table, (None, {})

    def current(self) -> Registry:
        """Return the registered schemas, reloading the table only if its files have changed."""
        (cached_fingerprint, registry), fingerprint = self._loaded, self._table.state()
        if fingerprint != cached_fingerprint:
            reader = self._table.spark.read.schema(SCHEMAS["writer_schemas"])
            registry = parse_registry(reader.parquet(self._table.path))
            self._loaded = fingerprint, registry
        return registry
