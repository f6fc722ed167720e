"""Tests for compacting archived trade files into a few large bundle files."""

from pathlib import Path
from urllib.parse import urlparse

from deskbook.sources import csv_files
from deskbook.sources.catalog import Sources
from deskbook.sources.seeds import with_archived_trades
from tests.compare import assert_same_rows
from tests.tables import HEADER


def test_restore_compacts_small_archived_files(spark, source):
    lines = [
        (f"{n}.csv", line_no, text)
        for n in range(300)
        for line_no, text in [(1, HEADER), (2, f"{n},,,,,,,,")]
    ]
    restored_uri = with_archived_trades(
        Sources(spark, source(trade_csv_lines=lines))
    ).location("trading_books")
    assert 0 < len(list(Path(urlparse(restored_uri).path).rglob("part-*"))) <= 4


def test_bundle_parses_to_same_rows_as_individual_files(spark, source, out, setting):
    # Synthetic edge-case file names and deliberately malformed lines.
    file_names = [
        "",
        "a,b.csv",
        "week 1+2.csv",
        "100%25.csv",
        "desk/x=1.csv",
        "old.bundle",
        "files.bundle",
    ]
    texts = [
        HEADER,
        "",
        "1,,,,,,,,",
        ",",
        '2,"open',
        "3,,,,,,,,\n4,,,,,,,,",
        "5,,,,,,,,\r",
        HEADER,
    ] * 5
    lines = [
        (file_name, line_no, text)
        for file_name in file_names
        for line_no, text in enumerate(texts, 1)
    ]
    archive_df = Sources(spark, source(trade_csv_lines=lines)).read("trade_csv_lines")
    csv_files.restore_files(archive_df, f"{out}/apart")
    csv_files.restore_as_bundle(archive_df, f"{out}/together")
    setting("spark.sql.files.maxPartitionBytes", 700)
    unbundled, bundled = (
        csv_files.parse_trade_lines(
            csv_files.read_lines(spark, f"{out}/{layout}", csv_files.LINE_END)
        ).toArrow()
        for layout in ("apart", "together")
    )
    assert_same_rows(bundled, unbundled)
    assert set(bundled["file_name"].to_pylist()) == set(file_names)
