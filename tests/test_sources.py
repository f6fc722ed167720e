from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from deskbook.plans import jobs as plans
from deskbook.sources import jobs
from deskbook.sources.catalog import ENVIRONMENT_SETTING, Sources
from deskbook.storage.table import Table
from tests.compare import assert_matches_definition, values
from tests.tables import HEADER, day, make_stock_bar, make_trade, write_tables


@pytest.fixture
def trade_file(tmp_path):
    def write_trade_file(name: str, text: str) -> str:
        (tmp_path / "trade_files").mkdir(exist_ok=True)
        (tmp_path / "trade_files" / name).write_bytes(text.encode())
        return str(tmp_path)

    return write_trade_file


def test_trades_are_per_environment_and_bars_are_shared(spark, source, setting):
    source_dir = source(us_stock_metrics=[make_stock_bar(1, "1", "2")])
    for trade_id, environment in enumerate(["dev", "prod"]):
        write_tables(
            Path(source_dir) / environment,
            trading_books=[make_trade(trade_id, 1, "BUY", 1, "1")],
        )
    assert values(Sources(spark, source_dir).trades, "trade_id") == [0]
    setting(ENVIRONMENT_SETTING, "prod")
    assert values(Sources(spark, source_dir).trades, "trade_id") == [1]
    assert Sources(spark, source_dir).stock_metrics.count() == 1


@pytest.mark.parametrize("case_sensitive", [False, True])
def test_column_names_are_matched_case_insensitively(
    spark, source, setting, case_sensitive
):
    path = (
        Path(source(us_stock_metrics=[make_stock_bar(1, "1", "2")]))
        / "us_stock_metrics.parquet"
    )
    bars = pq.read_table(path)
    pq.write_table(
        bars.rename_columns([name.upper() for name in bars.column_names]), path
    )
    setting("spark.sql.caseSensitive", case_sensitive)
    assert values(
        Sources(spark, path.parent).stock_metrics, "ticker", "close_price"
    ) == [("AAA", 2)]


def test_restaging_overwrites_table_from_given_start_date(spark, source, out):
    source_dir = source(
        us_stock_metrics=[
            make_stock_bar(day_offset, "1", "2") for day_offset in (0, 1, 2)
        ]
    )
    assert values(plans.stg_stock_metrics(spark, source_dir, out), "run_date") == [
        day(1),
        day(2),
    ]
    assert values(
        plans.stg_stock_metrics(spark, source_dir, out, floor=day(2)), "run_date"
    ) == [day(2)]


def test_csv_seed_files_are_read_as_source_tables(spark, tmp_path):
    (tmp_path / "trading_books.csv").write_text(
        f"{HEADER}\n7,2024-01-02,Ada,FX Desk,EUR/USD,1000,1.085,BUY,why not "
    )
    (tmp_path / "weights_table.csv").write_text(
        "REGION,DESK,TARGET_ALLOCATION\nEurope,FX Desk,0.4 "
    )
    assert values(Sources(spark, tmp_path).trades, "price", "notes") == [
        (Decimal("1.085"), "why not ")
    ]
    assert values(plans.stg_weights(spark, tmp_path), "target_allocation") == [0.4]
    (tmp_path / "weights_table.csv").write_text(
        "DESK,REGION,TARGET_ALLOCATION\nFX Desk,Europe,0.4"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        plans.stg_weights(spark, tmp_path)


def test_target_allocations_round_trip_through_csv(spark, source):
    edge_case_strings = [
        "",
        None,
        " padded ",
        'a "quoted", word',
        "two\nlines",
        "back\\slash\\",
        "#remark",
        "null",
        '""',
        "Zürich",
    ]
    edge_case_strings += ["line\r\nend", "\0"]
    targets = [(text, text, 0.1 + 0.2) for text in edge_case_strings] + [
        (None, None, None),
        ("tiny", "", 5e-324),
    ]
    source_dir = source(weights_table=targets)
    assert_matches_definition(
        plans.stg_weights(spark, source_dir), "stg_weights", source_dir
    )


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(
    spark, trade_file, out
):
    # Synthetic test data: these lines are intentionally malformed.
    unclosed_quote = '2,2024-01-02,Ada,D,T,1,1,BUY,"unclosed'
    bad_date = "4,2023-02-29,Ada,D,T,1,1,BUY,"
    well_formed = '1,2024-01-02, Ada,D,T,-5,0.5,buy,"say ""hi"", then"'
    lines = [HEADER, well_formed, unclosed_quote, "", '3,,,,"",,,,', bad_date, HEADER]
    source_dir = trade_file("week 1+2.csv", "\r\n".join(lines))
    jobs.load_trade_files(spark, source_dir, out)
    loaded_df = jobs.load_trade_files(spark, source_dir, out)
    assert values(
        loaded_df, "file_name", "line_no", "trader_name", "ticker", "price", "notes"
    ) == [
        ("week 1+2.csv", 2, " Ada", "T", Decimal("0.5"), 'say "hi", then'),
        ("week 1+2.csv", 5, None, None, None, None),
    ]
    quarantine_df = Table(spark, f"{out}/quarantine").read()
    assert values(quarantine_df, "line_no", "raw_line") == [
        (3, unclosed_quote),
        (6, bad_date),
        (7, HEADER),
    ]


def test_line_numbers_are_preserved_when_file_is_split_across_tasks(
    spark, trade_file, setting
):
    source_dir = trade_file(
        "long.csv",
        "\n".join([HEADER, *[f"{line_no},,,,,,,," for line_no in range(2, 3001)]]),
    )
    setting("spark.sql.files.maxPartitionBytes", 2000)
    assert values(jobs.load_trade_files(spark, source_dir), "line_no", "trade_id") == [
        (n, n) for n in range(2, 3001)
    ]
