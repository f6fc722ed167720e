"""Incremental note enrichment: a persisted table updated from the change feed, scoring only previously unseen notes."""

from pyspark.sql import DataFrame, SparkSession

from deskbook.changes.merge import TRADE_FEED, trade_versions
from deskbook.domain import TRADE_COLUMNS
from deskbook.notes.lexicon import Lexicon
from deskbook.notes.scoring import ENTITY_COLUMNS, extract_entities
from deskbook.operators.joins import skew_aware_join
from deskbook.operators.sieve import BloomFilter
from deskbook.storage.partitions import hash_partition_expr
from deskbook.storage.scratch import materialize
from deskbook.storage.table import Table


class StoredEntities:
    """The table `extracted_entities` in a folder, and beside it `note_scores`, with every text that was ever scored.

    `newly_scored` tells the texts that came in through the feed from those of the first build.
    """

    def __init__(self, spark: SparkSession, output_dir: str, lexicon: Lexicon):
        self.entities = TRADE_FEED.table(spark, f"{output_dir}/extracted_entities")
        self.scores = Table(
            spark,
            f"{output_dir}/note_scores",
            partition=hash_partition_expr(spark, "notes"),
        )
        self._lexicon = lexicon

    def build(self, trades: DataFrame) -> None:
        """Run the initial load: enrich and write the original trades, skipping tables that already exist.

        Trades are scored within their partitions, because joining them to distinct notes would shuffle every trade.
        """
        if not self.entities.exists():
            TRADE_FEED.store_original(
                self.entities,
                self._score(trades.select(*TRADE_COLUMNS), newly_scored=False),
            )
        if not self.scores.exists():
            self.scores.replace(
                self.read().select("notes", *ENTITY_COLUMNS, "newly_scored").distinct()
            )

    def refresh(self, trade_changes: DataFrame) -> None:
        """Upsert a batch of changes. A trade whose note becomes null is soft-deleted, like a cancelled trade."""
        changes = materialize(
            TRADE_FEED.newer_than_stored(self.entities, trade_versions(trade_changes)),
            "changes",
        )
        notes = materialize(
            changes.filter("NOT withdrawn AND notes IS NOT NULL")
            .select("notes")
            .distinct(),
            "texts",
        )
        bloom_filter = BloomFilter(notes, ["notes"])

        def read_cached_scores() -> DataFrame:
            return bloom_filter.listed(self.scores.read_near(notes))

        unscored_notes = notes.join(read_cached_scores(), "notes", "left_anti")
        self.scores.append(self._score(unscored_notes, newly_scored=True))
        enriched = skew_aware_join(changes, read_cached_scores(), ["notes"], "left")
        self.entities.upsert(
            enriched.selectExpr(
                "* EXCEPT (withdrawn)", "withdrawn OR notes IS NULL AS withdrawn"
            )
        )

    def read(self) -> DataFrame:
        return TRADE_FEED.live(self.entities.read()).drop(TRADE_FEED.number)

    def _score(self, df: DataFrame, newly_scored: bool) -> DataFrame:
        return extract_entities(df, self._lexicon).selectExpr(
            "*", f"{newly_scored} AS newly_scored"
        )
