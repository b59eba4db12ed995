"""End-to-end tests for the trade application. All messages and hosts are fictitious."""

import time
import tomllib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tapeworks.__main__ import main
from tapeworks.model import OPPORTUNITY
from tapeworks.operators.messages import decode_messages
from tapeworks.sources.folders import Folder
from tapeworks.sources.inputs import MESSAGE_SCHEMA
from tapeworks.sources.outputs import AppendTable, KeyedTable
from tapeworks.sources.topics import (
    KafkaSource,
    from_kafka,
    partition_and_sort_by_key,
    to_kafka,
)
from tapeworks.streaming.application import TradeApplication
from tapeworks.streaming.publishing import PRICE_TABLE
from tapeworks.streaming.settings import Settings, SettingsError
from tests import desk
from tests.desk import message, position, tombstone, trade

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "application.toml"

SETTINGS_TEMPLATE = """
home = "{0}/home"
registry = "{0}/writer_schemas.parquet"
start = "earliest"
interval = "100 milliseconds"
trades = {{ format = "parquet", path = "{0}/trade_messages.parquet" }}
positions = {{ format = "parquet", path = "{0}/position_messages.parquet" }}
output = {{ format = "parquet", path = "{0}/topics" }}
topics = {{ buys = "buys", sells = "sells", opportunities = "chances" }}
"""


class AppWorkspace:
    """Test workspace holding the application's inputs, settings and output."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = desk.write(folder)
        self.settings = tomllib.loads(SETTINGS_TEMPLATE.format(folder))
        self.topics = AppendTable(Folder(spark, folder / "topics"))

    def send(self, *messages):
        desk.add(self.folder, f"{messages[0]['topic'][:-1]}_messages", messages)

    def application(self, **overrides):
        return TradeApplication(
            self.spark, Settings.from_mapping({**self.settings, **overrides})
        )

    def published(self):
        if not self.topics.folder.numbers("batch"):
            return []
        return sorted(self.topics.read().select("topic", "seq").collect())


@pytest.fixture
def site(spark, tmp_path):
    return AppWorkspace(spark, tmp_path)


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_restarts_lose_no_data_and_position_updates_are_not_retroactive(site, registry):
    site.send(message(position(0, 50, "A", quantity=7)))
    site.send(message(trade(0, 1, "A")), message(trade(1, 2, "B", side="b")))
    site.application().drain()
    site.send(message(tombstone(1, 60, "A")), message(position(2, 61, "B", quantity=8)))
    site.send(message(trade(2, 70, "A")), message(trade(3, 71, "B")))
    site.application().drain().drain()

    routed = [("buys", 0), ("buys", 2), ("buys", 3), ("sells", 1)]
    assert site.published() == sorted([*routed, ("chances", 0), ("chances", 3)])
    opportunities_df = decode_messages(
        site.topics.read().filter("topic = 'chances'"), registry, OPPORTUNITY
    )
    assert dict(opportunities_df.select("seq", "position_quantity").collect()) == {
        0: 7,
        3: 8,
    }


def test_start_latest_applies_only_to_first_run(site):
    site.send(message(position(0, 0, "A")))
    site.send(message(trade(0, 1, "A")))
    site.application(start="latest").drain()
    site.send(message(trade(1, 2, "A")), message(trade(-5, 2, "B", partition_no=9)))
    site.application(start="latest").drain()
    assert site.published() == [("buys", -5), ("buys", 1), ("chances", 1)]


def test_publishes_prices_when_configured_and_ignores_stale_offsets(site):
    topics = {**site.settings["topics"], "prices": "prices"}
    for offsets in ([4, 5], [3, 5], [6]):
        site.send(*(message(trade(seq, 9 - seq, "A", float(seq))) for seq in offsets))
        application = site.application(topics=topics).drain()
    assert [seq for topic, seq in site.published() if topic == "prices"] == [5, 6]
    assert KeyedTable(application.trades.home / PRICE_TABLE).read().first().price == 6.0


def test_bad_message_fails_every_run_until_resolved_or_quarantined(site):
    unknown_schema_payload = desk.header(99) + desk.body(1, trade(0, 0, "A"))
    site.send(
        message(trade(0, 0, "A")),
        message(trade(1, 0, "A"), msg_value=unknown_schema_payload),
        message(trade(2, 0, "A"), msg_value=b"junk"),
        message(trade(3, 0, "A")),
        message(trade(8, 0, "B", partition_no=1)),
    )

    def run_expecting_failure(error_pattern):
        with pytest.raises(StreamingQueryException, match=error_pattern):
            site.application().drain()
        return [seq for _, seq in site.published()]

    assert run_expecting_failure("partition 0, offset 1: unknown_schema") == [0, 8]
    assert run_expecting_failure("partition 0, offset 1: unknown_schema") == [0, 8]

    registry_entry = {
        "schema_id": 99,
        "schema_json": desk.schema_json(*desk.WRITER_SCHEMAS[1]),
    }
    desk.add(site.folder, "writer_schemas", [registry_entry])
    assert run_expecting_failure("partition 0, offset 2: bad_header") == [0, 1, 8]

    site.send(message(trade(4, 0, "A")))
    application = site.application(on_bad_message="quarantine").drain()
    assert [seq for _, seq in site.published()] == [0, 1, 3, 4, 8]
    quarantined_df = application.trades.quarantine.read()
    assert quarantined_df.select("original.msg_value").collect() == [(b"junk",)]


def test_running_application_applies_position_updates_and_stops_on_request(site):
    site.send(message(position(0, 0, "A")))
    site.send(message(trade(0, 1, "A")))
    application = site.application()
    stop_event = Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(application.run, stop_event)
        try:
            wait_until(lambda: len(site.published()) == 2)
            site.send(message(tombstone(1, 2, "A")))
            wait_until(lambda: application.positions.output.read().isEmpty())
            site.send(message(trade(1, 3, "A")))
            wait_until(lambda: len(site.published()) > 2)
        finally:
            stop_event.set()
        future.result()
    assert site.published() == [("buys", 0), ("buys", 1), ("chances", 0)]
    assert site.spark.streams.active == []


def test_loads_newly_registered_schemas_without_restart(site):
    application = site.application()
    stop_event = Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(application.run, stop_event)
        try:
            site.send(message(trade(0, 1, "A")))
            wait_until(lambda: site.published() or future.done())
            for base_schema_id, row in [
                (2, position(0, 2, "A")),
                (1, trade(1, 3, "A")),
            ]:
                schema = desk.schema_json(*desk.WRITER_SCHEMAS[base_schema_id])
                registry_entry = {
                    "schema_id": 90 + base_schema_id,
                    "schema_json": schema,
                }
                desk.add(site.folder, "writer_schemas", [registry_entry])
                site.send(
                    message(
                        row,
                        msg_value=desk.header(90 + base_schema_id)
                        + desk.body(base_schema_id, row),
                    )
                )
                wait_until(
                    lambda: application.positions.output.read().count() or future.done()
                )
            wait_until(lambda: len(site.published()) > 1 or future.done())
        finally:
            stop_event.set()
        future.result()
    assert site.published() == [("buys", 0), ("buys", 1), ("chances", 1)]


def test_valid_batch_leaves_quarantine_empty(site):
    site.send(message(trade(0, 1, "A")))
    quarantine = site.application(on_bad_message="quarantine").drain().trades.quarantine
    assert (
        quarantine.folder.numbers("batch") == [] and quarantine.read().collect() == []
    )


def test_query_failure_stops_all_streams(site):
    site.send(message(trade(0, 1, "A"), msg_value=None))
    with pytest.raises(StreamingQueryException, match="null_value"):
        site.application().run(Event())
    assert site.spark.streams.active == []


def test_cli_runs_from_settings_file(site, tmp_path):
    site.send(message(trade(0, 1, "A")))
    (tmp_path / "settings.toml").write_text(SETTINGS_TEMPLATE.format(tmp_path))
    main([str(tmp_path / "settings.toml"), "--once"])
    assert site.published() == [("buys", 0)]


@pytest.mark.parametrize(
    "path",
    [
        ("home",),
        ("registry",),
        ("trades", "topic"),
        ("positions", "options", "kafka.bootstrap.servers"),
        ("output", "path"),
        ("output", "format"),
        ("topics", "sells"),
    ],
)
def test_missing_setting_error_includes_key_path(path):
    settings = tomllib.loads(EXAMPLE_CONFIG_PATH.read_text())
    del reduce(dict.get, path[:-1], settings)[path[-1]]
    with pytest.raises(SettingsError, match=f"{'.'.join(path)} is missing"):
        Settings.from_mapping(settings)


def test_rejects_unknown_setting():
    with pytest.raises(SettingsError, match="unknown setting on_bad_messages"):
        Settings.from_mapping(
            {
                **tomllib.loads(EXAMPLE_CONFIG_PATH.read_text()),
                "on_bad_messages": "stop",
            }
        )


def test_settings_repr_hides_connection_options():
    settings = Settings.from_mapping(tomllib.loads(EXAMPLE_CONFIG_PATH.read_text()))
    assert isinstance(settings.trades, KafkaSource)
    assert "broker.example" not in repr(settings)


def test_converts_kafka_rows_to_messages_and_back(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka(
        spark.createDataFrame([(b"k", None, "t", 3, 7, desk.START)], kafka_schema)
    )
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    topic, key, value, headers = to_kafka(messages_df).first()
    assert (topic, key, value) == ("t", b"k", None)
    assert dict(headers) == {
        "partition_no": b"3",
        "seq": b"7",
        "ts": b"1740960000000000",
    }


def test_kafka_round_trip_preserves_per_key_order_and_source_metadata(spark):
    rows = [
        message(trade(seq * 7 % 40, seq, "ABC"[seq % 3], partition_no=4))
        for seq in range(40)
    ]
    messages_df = desk.make_df(spark, "trade_messages", rows).repartition(5)
    kafka_df = to_kafka(partition_and_sort_by_key(messages_df)).selectExpr(
        "*",
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "now() AS timestamp",
    )
    consumed = from_kafka(kafka_df.orderBy("offset"), origins=True).collect()
    assert sorted(consumed) == sorted(messages_df.collect())
    for key in (b"A", b"B", b"C"):
        offsets = [row.seq for row in consumed if row.msg_key == key]
        assert offsets == sorted(offsets)
