"""Trade application settings, validated before startup."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from tapeworks.model import TOPICS, Topics
from tapeworks.sources.topics import FileSource, KafkaSink, KafkaSource, MessageSource

_DEFAULTS = {"start": "latest", "on_bad_message": "stop", "interval": "5 seconds"}
_KNOWN_SETTINGS = {
    "home",
    "registry",
    "trades",
    "positions",
    "output",
    "topics",
    *_DEFAULTS,
}


class SettingsError(ValueError):
    """A setting is missing or invalid. The message includes its name but never its value."""


@dataclass(frozen=True)
class Settings:
    """Source, sink and checkpoint configuration for the application.

    ``output`` is either the directory of a message table or a Kafka sink.
    """

    home: str
    registry: str
    trades: MessageSource
    positions: MessageSource
    output: str | KafkaSink
    topics: Topics
    publish_prices: bool
    from_latest: bool
    strict: bool
    interval: str

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "Settings":
        """Read nested settings, laid out as in ``examples/application.toml``."""
        if unknown_keys := sorted(settings.keys() - _KNOWN_SETTINGS):
            raise SettingsError(f"unknown setting {', '.join(unknown_keys)}")
        topic_names = {
            role: _get_required(settings, "topics", role)
            for role in ("buys", "sells", "opportunities")
        }
        if "prices" in settings["topics"]:
            topic_names["prices"] = _get_required(settings, "topics", "prices")
        settings = {**_DEFAULTS, **settings}
        return cls(
            home=_get_required(settings, "home"),
            registry=_get_required(settings, "registry"),
            trades=_parse_source(settings, "trades"),
            positions=_parse_source(settings, "positions"),
            output=_parse_sink(settings, "output"),
            topics=replace(TOPICS, **topic_names),
            publish_prices="prices" in topic_names,
            from_latest=_get_choice(settings, ("latest", "earliest"), "start")
            == "latest",
            strict=_get_choice(settings, ("stop", "quarantine"), "on_bad_message")
            == "stop",
            interval=_get_required(settings, "interval"),
        )


def _parse_source(settings: Mapping[str, Any], section: str) -> MessageSource:
    if _is_kafka(settings, section):
        return KafkaSource(
            _get_required(settings, section, "topic"),
            _get_kafka_options(settings, section),
        )
    return FileSource(
        _get_required(settings, section, "path"), settings[section].get("options", {})
    )


def _parse_sink(settings: Mapping[str, Any], section: str) -> str | KafkaSink:
    if _is_kafka(settings, section):
        return KafkaSink(_get_kafka_options(settings, section))
    return _get_required(settings, section, "path")


def _is_kafka(settings: Mapping[str, Any], section: str) -> bool:
    return _get_choice(settings, ("parquet", "kafka"), section, "format") == "kafka"


def _get_kafka_options(settings: Mapping[str, Any], section: str) -> Mapping[str, str]:
    _get_required(settings, section, "options", "kafka.bootstrap.servers")
    return settings[section]["options"]


def _get_choice(
    settings: Mapping[str, Any], choices: tuple[str, ...], *path: str
) -> str:
    value = _get_required(settings, *path)
    if value not in choices:
        raise SettingsError(f"setting {'.'.join(path)} must be {' or '.join(choices)}")
    return value


def _get_required(settings: Mapping[str, Any], *path: str) -> Any:
    value = settings
    for key in path:
        value = value.get(key) if isinstance(value, Mapping) else None
    if not value:
        raise SettingsError(f"setting {'.'.join(path)} is missing")
    return value
