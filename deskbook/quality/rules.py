"""Validation rules that find invalid rows, duplicate keys and unaccepted values in trades and market bars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deskbook.domain import HAS_VALID_SIDE, IS_EQUITY_DESK, REQUIRED_COLUMNS
from deskbook.functions.columns import (
    all_not_null,
    is_in,
    named_columns,
    concat_true_names,
    quoted,
    sum_columns,
)
from deskbook.operators.joins import null_safe_semi_join
from deskbook.operators.skew import find_duplicate_keys
from deskbook.sources.staging import BAR_PRICES
from deskbook.storage.scratch import materialize


def failed_trade_checks_expr(repeated_id: str = "false") -> str:
    """Build a SQL expression listing a trade's failed checks, empty if valid. A null fails only its not-null check."""
    return concat_true_names(
        {
            **{f"null_{name}": f"{name} IS NULL" for name in REQUIRED_COLUMNS},
            "repeated_id": repeated_id,
            "bad_quantity": "quantity <= 0",
            "bad_price": "price <= 0",
            "bad_trade_type": f"NOT {HAS_VALID_SIDE}",
        }
    )


def validate_trades(trades: DataFrame) -> DataFrame:
    """Add `failed_checks` to every trade. A duplicate trade id fails all rows that share it."""
    with_id_counts = trades.join(
        find_duplicate_keys(trades, ["trade_id"]), "trade_id", "left"
    )
    return with_id_counts.selectExpr(
        *trades.columns, f"{failed_trade_checks_expr('row_count > 1')} AS failed_checks"
    )


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return bars with missing, out-of-range or inconsistent values, along with their `failed_checks`."""
    price_columns = [f"day_{price}" for price in BAR_PRICES]
    rules = {
        "missing_value": f"NOT ({all_not_null('ticker', *price_columns)}) OR ({IS_EQUITY_DESK} AND volume IS NULL)",
        "bad_price": f"least({', '.join(price_columns)}) <= 0",
        "bad_volume": "volume < 0",
        "bad_high": f"day_high < greatest({', '.join(price_columns)})",
        "bad_low": f"day_low > least({', '.join(price_columns)})",
    }
    return bars.filter(" OR ".join(rules.values())).selectExpr(
        f"if({IS_EQUITY_DESK}, 'stock', 'fx') AS market",
        "trade_date AS run_date",
        "ticker",
        *[f"day_{price} AS {price}_price" for price in BAR_PRICES],
        "volume",
        f"{concat_true_names(rules)} AS failed_checks",
    )


def repeats(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with `row_count` and `distinct_rows`. Full rows are shuffled only for those keys."""
    duplicates = null_safe_semi_join(rows, find_duplicate_keys(rows, key), key)
    row_counts = duplicates.groupBy(*rows.columns).agg(
        *named_columns(row_count="count(*)")
    )
    return row_counts.groupBy(*key).agg(
        *sum_columns(["row_count"]), *named_columns(distinct_rows="count(*)")
    )


def find_unaccepted_values(
    rows: DataFrame, rule_sets: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Count rows per rule set, column and unaccepted value. Rules for columns absent from `rows` are skipped."""
    stack_args = [
        f"{quoted(rule_set)}, '{column}', if({is_in(column, accepted_values)}, NULL, {column})"
        for rule_set, code_lists in rule_sets.items()
        for column, accepted_values in code_lists.items()
        if column in rows.columns
    ]
    unpivoted = rows.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (rule_set, column_name, found_value)"
    )
    return (
        unpivoted.filter("found_value IS NOT NULL")
        .groupBy(*unpivoted.columns)
        .agg(*named_columns(row_count="count(*)"))
    )


def find_double_bookings(trades: DataFrame) -> DataFrame:
    """Return groups of complete trades that match on all columns except id and notes, and have at least two ids."""
    match_columns = [name for name in REQUIRED_COLUMNS if name != "trade_id"]
    complete_trades = trades.filter(all_not_null(*REQUIRED_COLUMNS)).selectExpr(
        "*", f"xxhash64({', '.join(match_columns)}) AS hashed"
    )
    # Prefilter cheaply by hash, then compare the candidates on the actual columns to rule out collisions.
    candidate_hashes = (
        complete_trades.groupBy("hashed")
        .agg(*named_columns(several="min(trade_id) < max(trade_id)"))
        .filter("several")
    )
    candidates = complete_trades.join(
        materialize(candidate_hashes, "suspect-bookings"), "hashed", "left_semi"
    )
    groups = candidates.groupBy(*match_columns).agg(
        *named_columns(
            trade_ids="count(DISTINCT trade_id)",
            first_trade_id="min(trade_id)",
            last_trade_id="max(trade_id)",
            same_notes="count(notes) = 0 OR (count(notes) = count(*) AND min(notes) = max(notes))",
        )
    )
    return groups.filter("trade_ids > 1")
