"""Explicit schemas for all source tables. Schema inference is not used."""

_TRADE_DETAILS_DDL = (
    "trade_date date, trader_name string, desk string, ticker string, quantity bigint, price decimal(18,4), "
    "trade_type string, notes string"
)
_OHLC_DDL = (
    "open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4)"
)

SCHEMAS = {
    "trading_books": f"trade_id bigint, {_TRADE_DETAILS_DDL}",
    "us_stock_metrics": f"run_date date, ticker string, {_OHLC_DDL}, volume bigint",
    "forex_metrics": f"run_date date, currency_pair_name string, {_OHLC_DDL}",
    "weights_table": "region string, desk string, target_allocation double",
    "trade_csv_lines": "file_name string, line_no int, raw_line string",
    "trade_changes": (
        "change_id bigint, trade_id bigint, change_type string, changed_at timestamp, received_at timestamp, "
        f"{_TRADE_DETAILS_DDL}"
    ),
    "stock_revisions": (
        f"revision_id bigint, revised_at timestamp, run_date date, ticker string, {_OHLC_DDL}, volume bigint"
    ),
    "note_labels": (
        "label_id bigint, notes string, held_out boolean, driver_label string, sentiment_label double, "
        "signal_label string"
    ),
    "sentiment_terms": "term string, weight int",
    "signal_phrases": "phrase string",
    "driver_terms": "term string, driver string, weight int",
}
