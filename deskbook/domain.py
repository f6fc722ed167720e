"""Domain constants and SQL expressions shared by all jobs."""

from datetime import date

# Desks that have market bars, as named in the trade data.
EQUITY_DESK = "Equity Desk"
FX_DESK = "FX Desk"

# Trade driver categories.
MARKET_SIGNAL = "Market Signal"
EXECUTION_STRATEGY = "Execution Strategy"

# Report labels for a trade price compared with the open, the close, and both.
VS_OPEN_LABELS = ("Better than open", "Worse than open", "Equal to open")
VS_CLOSE_LABELS = ("Better than close", "Worse than close", "Equal to close")
BEST_PRICE = "Best price of day"
WORST_PRICE = "Worst price of day"
MIDDLE_PRICE = "Middle price of day"

# Market bars before this date are not staged.
BAR_DATE_FLOOR = date(2024, 1, 1)

# Freshness thresholds for the trade feed, in hours.
TRADE_WARN_HOURS = 2
TRADE_ERROR_HOURS = 6

TRADE_COLUMNS = [
    "trade_id",
    "trade_date",
    "trader_name",
    "desk",
    "ticker",
    "quantity",
    "price",
    "trade_type",
    "notes",
]
REQUIRED_COLUMNS = [name for name in TRADE_COLUMNS if name != "notes"]

# Row predicates, as Spark SQL.
IS_PRICED_DESK = f"desk IN ('{EQUITY_DESK}', '{FX_DESK}')"
IS_EQUITY_DESK = f"desk = '{EQUITY_DESK}'"
IS_FX_DESK = f"desk = '{FX_DESK}'"
IS_BUY = "trade_type = 'BUY'"
IS_SELL = "trade_type = 'SELL'"
HAS_VALID_SIDE = "trade_type IN ('BUY', 'SELL')"
IS_VALID_FILL = f"quantity > 0 AND price > 0 AND {HAS_VALID_SIDE}"
IS_VALID_TRADE = " AND ".join(
    [*(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS), IS_VALID_FILL]
)

# Derived columns, as Spark SQL: the side's sign (+1 for a buy, -1 for a sell) and the ticker's reporting region.
SIDE_SIGN = "CASE trade_type WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END"
REGION = "if(contains(ticker, '/'), 'Europe', 'North America')"
