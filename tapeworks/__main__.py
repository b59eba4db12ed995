"""Run the trade application from a settings file."""

import argparse
import signal
import tomllib
from collections.abc import Sequence
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession

from tapeworks.streaming.application import TradeApplication
from tapeworks.streaming.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tapeworks", description=__doc__)
    parser.add_argument(
        "settings", type=Path, help="a file like examples/application.toml"
    )
    parser.add_argument(
        "--once", action="store_true", help="handle what has arrived, then stop"
    )
    args = parser.parse_args(argv)
    settings = Settings.from_mapping(
        tomllib.loads(args.settings.read_text(encoding="utf-8"))
    )

    builder = SparkSession.builder.appName("tapeworks").config(
        "spark.ui.enabled", "false"
    )
    application = TradeApplication(builder.getOrCreate(), settings)
    if args.once:
        application.drain()
        return
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    application.run(stop_event)


if __name__ == "__main__":
    main()
