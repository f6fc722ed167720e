"""Store an environment's staging tables and view definitions, and register them in a Spark session."""

import json
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators.parallel import run_in_parallel
from deskbook.plans.models import RELATIONS, Model
from deskbook.sources.catalog import Sources, resolve_environment
from deskbook.sources.seeds import with_loaded_seeds
from deskbook.storage.files import FileSystemClient
from deskbook.storage.scratch import resolve_output_path
from deskbook.storage.table import Table


class PublishedModels:
    """Reads models by name from an environment directory, with tables at `<layer>/<model>`. No sources are required.

    Reading a model registers the temp view `<environment>_<layer>_<model>` and an unqualified `<model>` view, which
    refers to the most recently used environment. Views store no data and are replanned after an upstream table is
    overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        environment: str,
        models: dict[str, Model],
    ):
        self.spark = spark
        self.environment = environment
        self.folder = f"{warehouse_dir}/{environment}"
        self.models = models
        self._planned: dict[str, tuple[dict[str, int], DataFrame]] = {}
        self._locks = {name: RLock() for name in models}

    @staticmethod
    def open(
        spark: SparkSession, warehouse_dir: str, environment: str | None = None
    ) -> "PublishedModels":
        """Load the latest model definitions published under `warehouse_dir` by any process."""
        environment = resolve_environment(spark, environment)
        fs = FileSystemClient(spark, warehouse_dir)
        catalog_dir = f"{warehouse_dir}/{environment}/catalog"
        if not (catalog_files := fs.names(catalog_dir)):
            raise FileNotFoundError(
                f"no models are published in {warehouse_dir}/{environment}"
            )
        functions_by_name = {
            model.compute.__name__: model.compute for model in RELATIONS.values()
        }
        models = {
            name: Model(
                entry["layer"],
                functions_by_name[entry["function"]],
                tuple(entry["reads"]),
            )
            for name, entry in json.loads(
                fs.read_text(f"{catalog_dir}/{catalog_files[-1]}")
            ).items()
        }
        return PublishedModels(spark, warehouse_dir, environment, models)

    def model(self, name: str) -> Model:
        if name not in self.models:
            raise ValueError(
                f"unknown model {name!r}; use one of {', '.join(self.models)}"
            )
        return self.models[name]

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{self.model(name).layer}/{name}")

    def tables_under(self, name: str) -> set[str]:
        """Return the staging tables that a model depends on, directly or transitively."""
        model = self.model(name)
        return (
            {name}
            if model.is_table
            else set().union(*map(self.tables_under, model.reads))
        )

    def read(self, name: str) -> DataFrame:
        """Read a model against the current staging table versions. Concurrent readers wait while one thread plans it."""
        model = self.model(name)
        with self._locks[name]:
            inputs = run_in_parallel(
                self.spark,
                *[partial(self.read, dependency) for dependency in model.reads],
            )
            versions = {
                table: self.table(table).version for table in self.tables_under(name)
            }
            if name not in self._planned or self._planned[name][0] != versions:
                df = (
                    self.table(name).read()
                    if model.is_table
                    else model.compute(*inputs)
                )
                for view_name in (f"{self.environment}_{model.layer}_{name}", name):
                    df.createOrReplaceTempView(view_name)
                self._planned[name] = versions, df
            return self._planned[name][1]

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement after registering every model whose name appears in it."""
        referenced_models = [name for name in self.models if name in statement.lower()]
        for name, df in zip(
            referenced_models,
            run_in_parallel(
                self.spark, *[partial(self.read, name) for name in referenced_models]
            ),
        ):
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement)


class Warehouse(PublishedModels):
    """Builds models from their sources. Without `warehouse_dir`, output only lasts for the life of the application.

    Each staging table records a fingerprint of its sources. On first read, the table is rebuilt if the fingerprint has
    changed, so a run never reports from a stale table or rebuilds an unchanged one.
    """

    def __init__(self, sources: Sources, warehouse_dir: str | None = None):
        super().__init__(
            sources.spark,
            resolve_output_path(sources.spark, warehouse_dir),
            sources.environment,
            RELATIONS,
        )
        self.sources = sources
        self._is_lasting = bool(warehouse_dir)
        self._current: set[str] = set()

    def failures(self, suite: str) -> Table:
        """Return the table that stores failures for a data quality check suite."""
        return Table(self.spark, f"{self.folder}/failures/{suite}")

    def source(self, table: str) -> DataFrame:
        """Return a source's raw rows. For CSV trade files, return the rows successfully loaded into staging."""
        is_seed = table == "trading_books" and self.sources.format(table) == "csv"
        return self.read("stg_trading_books") if is_seed else self.sources.read(table)

    def build(self, name: str) -> DataFrame:
        """Rebuild a staging table unconditionally, or plan a view, and return its DataFrame."""
        if self.model(name).is_table:
            self._stage(name, self._state_of_sources(name))
        return self.read(name)

    def refresh(self, name: str) -> bool:
        """Rebuild a staging table if it is missing or its sources have changed. Return True if it was rebuilt."""
        source_state = self._state_of_sources(name)
        if is_stale := not source_state or self.table(name).progress != source_state:
            self._stage(name, source_state)
        self._current.add(name)
        return is_stale

    def read(self, name: str) -> DataFrame:
        is_table = self.model(name).is_table
        with self._locks[name]:
            if is_table and name not in self._current:
                self.refresh(name)
            return super().read(name)

    def preview(self, name: str, limit: int = 10) -> DataFrame:
        """Return up to `limit` rows of a model. A staging table that does not exist yet is previewed from its source."""
        model = self.model(name)
        is_missing_table = model.is_table and not self.table(name).exists()
        return (
            model.compute(self.sources) if is_missing_table else self.read(name)
        ).limit(limit)

    def publish(self) -> None:
        """Refresh all staging tables and write the model definitions alongside them for `PublishedModels.open`."""
        run_in_parallel(
            self.spark,
            *[
                partial(self.read, name)
                for name, model in self.models.items()
                if model.is_table
            ],
        )
        entries = {
            name: {
                "layer": model.layer,
                "function": model.compute.__name__,
                "reads": model.reads,
            }
            for name, model in self.models.items()
        }
        fs = FileSystemClient(self.spark, self.folder)
        catalog_dir = f"{self.folder}/catalog"
        catalog_json = json.dumps(entries, indent=2)
        catalog_files = fs.names(catalog_dir)
        if (
            not catalog_files
            or fs.read_text(f"{catalog_dir}/{catalog_files[-1]}") != catalog_json
        ):
            fs.create_text(
                f"{catalog_dir}/{len(catalog_files) + 1:06d}.json", catalog_json
            )

    def _state_of_sources(self, name: str) -> dict[str, int]:
        """Return the source fingerprint, or an empty dict for a temporary warehouse that later runs cannot reopen."""
        return (
            {"sources": self.sources.fingerprint(*self.model(name).sources)}
            if self._is_lasting
            else {}
        )

    def _stage(self, name: str, source_state: dict[str, int]) -> None:
        """Overwrite a staging table. `source_state` is captured before reading, so the next run detects later changes."""
        model = self.model(name)
        df = model.compute(
            with_loaded_seeds(self.sources, model.sources, f"{self.folder}/seeds")
        )
        self.table(name).replace(df, **source_state)
        self._current.add(name)
