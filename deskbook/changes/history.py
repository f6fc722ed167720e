"""Audit trail of trade changes (SCD Type 2)."""

from pyspark.sql import DataFrame

from deskbook.domain import TRADE_COLUMNS
from deskbook.operators.ordered import (
    NextValue,
    WindowFn,
    RunningSum,
    apply_skew_aware_windows,
)


def version_history(trade_changes: DataFrame) -> DataFrame:
    """Return one row per change, with its version number within the trade and its validity interval."""
    return apply_skew_aware_windows(
        trade_changes.drop("received_at").distinct(),
        ["trade_id"],
        _assign_version_numbers,
        like=trade_changes,
    )


def _assign_version_numbers(changes: DataFrame, over: WindowFn) -> DataFrame:
    versions = over(
        changes,
        ["changed_at", "change_id"],
        place=RunningSum("1L"),
        valid_to=NextValue("changed_at"),
    )
    return versions.selectExpr(
        "trade_id",
        "int(place) AS version_no",
        "change_id",
        "change_type",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AND change_type != 'CANCEL' AS is_live",
        *[name for name in TRADE_COLUMNS if name != "trade_id"],
    )
