"""Locate and read the source tables of an environment."""

from copy import copy
from datetime import date
from functools import reduce
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from deskbook.domain import BAR_DATE_FLOOR
from deskbook.sources import staging
from deskbook.sources.config import parse_config
from deskbook.sources.csv_files import read_csv_table, read_lines_stream
from deskbook.sources.schemas import SCHEMAS
from deskbook.storage.files import FileSystemClient
from deskbook.storage.table import Table

ENVIRONMENTS = ("dev", "prod")
ENVIRONMENT_SETTING = "spark.deskbook.environment"
CONFIG_FILE = "sources.toml"


def resolve_environment(spark: SparkSession, environment: str | None = None) -> str:
    """Return the given environment, falling back to the session config and then to dev."""
    environment = (
        spark.conf.get(ENVIRONMENT_SETTING, "dev")
        if environment is None
        else environment
    )
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"unknown environment {environment!r}; use one of {', '.join(ENVIRONMENTS)}"
        )
    return environment


class Sources:
    """The source tables that `place` names: a configuration file in the form of sources.toml, or a folder.

    A folder may hold such a file under that name. Tables without a configured location lie in the folder as
    `<table>.parquet` or `<table>.csv`, or, if they are an environment's own, in `<folder>/<environment>`.

    The properties give the tables as staging would, without storing them. Each use lists the files anew, so a
    long-running job sees what has landed since. Bars before `floor` are left out. A stream takes files of about
    `batch_bytes` at most in one batch, and leaves the rest to the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: str,
        environment: str | None = None,
        floor: date = BAR_DATE_FLOOR,
        batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.environment = resolve_environment(spark, environment)
        self.floor = floor
        self._stream_options = (
            {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        )
        place = str(place).rstrip("/")
        self._files = FileSystemClient(spark, place)
        config_path = place if place.endswith(".toml") else f"{place}/{CONFIG_FILE}"
        self.folder = config_path.rpartition("/")[0] or "."
        is_configured = config_path == place or self._files.exists(config_path)
        self.config = parse_config(
            self._files.read_text(config_path) if is_configured else ""
        )

    def relocated(
        self, table: str, location: str, format: str, line_end: str | None = None
    ) -> Self:
        """Return a copy of this catalog with one table's location, format and line separator overridden."""
        updated = copy(self)
        location = FileSystemClient(self.spark, location).qualified(location)
        table_config = self.config[table]._replace(
            location=location, format=format, line_end=line_end
        )
        updated.config = self.config | {table: table_config}
        return updated

    def location(
        self, table: str, suffixes: tuple[str, ...] = (".parquet", ".csv")
    ) -> str:
        if table in self.config and (configured_path := self.config[table].location):
            path = configured_path.replace("{environment}", self.environment).rstrip(
                "/"
            )
            return (
                path
                if path.startswith("/") or urlparse(path).scheme
                else f"{self.folder}/{path}"
            )
        for folder in (f"{self.folder}/{self.environment}", self.folder):
            for suffix in suffixes:
                if self._files.exists(path := f"{folder}/{table}{suffix}"):
                    return path
        raise FileNotFoundError(
            f"no table {table} for environment {self.environment} under {self.folder}"
        )

    def format(self, table: str) -> str:
        return self.config[table].format or (
            "csv" if self.location(table).endswith(".csv") else "parquet"
        )

    def read(self, table: str) -> DataFrame:
        """Read a raw table with its declared schema. Column names are matched case-insensitively."""
        path = self.location(table)
        schema_ddl = SCHEMAS[table]
        match self.format(table):
            case "csv":
                return read_csv_table(self.spark, path, table)
            case "table":
                return Table(self.spark, path).read().to(StructType.fromDDL(schema_ddl))
        if self.spark.conf.get("spark.sql.caseSensitive").lower() != "true":
            return self.spark.read.schema(schema_ddl).parquet(path)
        schema = StructType.fromDDL(schema_ddl)
        physical_names = {
            name.lower(): name for name in self.spark.read.parquet(path).columns
        }
        read_schema = StructType(
            [
                StructField(physical_names.get(f.name, f.name), f.dataType)
                for f in schema
            ]
        )
        return self.spark.read.schema(read_schema).parquet(path).toDF(*schema.names)

    def fingerprint(self, *tables: str) -> int:
        """Hash `floor` and the paths, sizes and modification times of the tables' files, without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reduce(
            DataFrame.union, [reader.load(self.location(table)) for table in tables]
        )
        hash_expr = f"xxhash64('{self.floor}', bit_xor(xxhash64(path, length, modificationTime)))"
        return files.selectExpr(hash_expr).first()[0]

    def watch(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in a table's Parquet directory."""
        reader = self.spark.readStream.options(**self._stream_options).schema(
            SCHEMAS[table]
        )
        return reader.parquet(
            self.location(table, (".parquet",)), recursiveFileLookup=True
        )

    def watch_trade_files(self) -> DataFrame:
        """Return a streaming DataFrame of lines from the CSV files arriving in the `trade_files` directory."""
        return read_lines_stream(self.spark, self.trade_files, **self._stream_options)

    @property
    def trade_files(self) -> str:
        return self.location("trade_files", ("",))

    @property
    def trades(self) -> DataFrame:
        return self.read("trading_books")

    @property
    def stock_metrics(self) -> DataFrame:
        return staging.stage_stock_metrics(self.read("us_stock_metrics"), self.floor)

    @property
    def forex_metrics(self) -> DataFrame:
        return staging.stage_forex_metrics(self.read("forex_metrics"), self.floor)

    @property
    def weights(self) -> DataFrame:
        return self.read("weights_table")

    @property
    def equity_bars(self) -> DataFrame:
        return staging.equity_bars(self.stock_metrics)

    @property
    def fx_bars(self) -> DataFrame:
        return staging.fx_bars(self.forex_metrics)

    @property
    def bars(self) -> DataFrame:
        return staging.union_market_bars(self.stock_metrics, self.forex_metrics)
