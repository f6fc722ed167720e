"""The configuration of the sources, from files in the form of sources.toml."""

import tomllib
from importlib.resources import files
from typing import NamedTuple

from deskbook.sources.schemas import SCHEMAS

FORMATS = ("parquet", "csv", "table")


class FreshnessThresholds(NamedTuple):
    """The date column used to measure a table's freshness, and the warning and error thresholds in hours."""

    column: str
    warn_hours: int
    error_hours: int


class SourceConfig(NamedTuple):
    location: str | None = None
    format: str | None = None
    line_end: str | None = None
    freshness: FreshnessThresholds | None = None


def parse_config(text: str = "") -> dict[str, SourceConfig]:
    """Return the config of every source, with the TOML in `text` overriding the built-in defaults."""
    config = dict.fromkeys(SCHEMAS, SourceConfig())
    for toml_text in (
        (files(__package__) / "sources.toml").read_text(encoding="utf-8"),
        text,
    ):
        for table, options in tomllib.loads(toml_text).items():
            if table not in config:
                raise ValueError(
                    f"unknown source {table!r}; use one of {', '.join(config)}"
                )
            if options.get("format", FORMATS[0]) not in FORMATS:
                raise ValueError(
                    f"unknown format {options['format']!r} of {table}; use one of {', '.join(FORMATS)}"
                )
            if "freshness" in options:
                options["freshness"] = FreshnessThresholds(**options["freshness"])
            config[table] = config[table]._replace(**options)
    return config
