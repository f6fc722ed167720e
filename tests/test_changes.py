import random

import pytest

from deskbook.changes import entities
from deskbook.notes.lexicon import Lexicon
from deskbook.sources.catalog import Sources
from deskbook.storage.table import Table
from tests.compare import measure_stage_metrics, values
from tests.tables import WORD_LISTS, make_trade


def test_enrichment_does_not_shuffle_trades(spark, source, out, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    trades = [
        make_trade(n, 1, "BUY", 1, "1", notes=f"calm {n % 10}") for n in range(5000)
    ]
    sources = Sources(spark, source(trading_books=trades, **WORD_LISTS))
    entity_store = entities.StoredEntities(spark, out, Lexicon.of(sources))
    assert (
        measure_stage_metrics(
            spark, lambda: entity_store.build(sources.trades)
        ).shuffled_rows
        < 100
    )
    assert (entity_store.read().count(), entity_store.scores.read().count()) == (
        5000,
        10,
    )
