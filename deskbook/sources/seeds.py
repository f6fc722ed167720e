"""Seeds: manually maintained CSV sources that are loaded into tables before downstream models are built."""

from collections.abc import Iterable

from deskbook.sources import csv_files
from deskbook.sources.catalog import Sources
from deskbook.storage.scratch import new_scratch_path
from deskbook.storage.table import Table


def with_loaded_seeds(sources: Sources, tables: Iterable[str], folder: str) -> Sources:
    """Load the CSV sources among `tables` into tables under `folder`, and return a catalog that points to them.

    Malformed trade lines do not fail the load. They are written to the table `<folder>/trading_books/quarantine`.
    """
    for table in [table for table in tables if sources.format(table) == "csv"]:
        table_path = f"{folder}/{table}"
        if table == "trading_books":
            lines = csv_files.read_lines(
                sources.spark, sources.location(table), sources.config[table].line_end
            )
            csv_files.store_trade_lines(lines, table_path)
            table_path += "/trades"
        else:
            Table(sources.spark, table_path).replace(sources.read(table))
        sources = sources.relocated(table, table_path, "table")
    return sources


def with_archived_trades(sources: Sources) -> Sources:
    """Restore the CSV files archived in `trade_csv_lines` as a bundle, and return a catalog that reads trades from it."""
    restored_path = new_scratch_path(sources.spark, "trade-files")
    csv_files.restore_as_bundle(sources.read("trade_csv_lines"), restored_path)
    return sources.relocated("trading_books", restored_path, "csv", csv_files.LINE_END)


def with_targets_as_csv(sources: Sources) -> Sources:
    """Return a catalog that reads target allocations from CSV, exporting them first if they are in another format."""
    if sources.format("weights_table") == "csv":
        return sources
    export_path = new_scratch_path(sources.spark, "targets")
    csv_files.write_csv_table(sources.weights, export_path)
    return sources.relocated("weights_table", export_path, "csv")
