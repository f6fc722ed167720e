SELECT *, concat_ws(',',
    if(trade_id IS NULL, 'null_trade_id', NULL), if(trade_date IS NULL, 'null_trade_date', NULL),
    if(trader_name IS NULL, 'null_trader_name', NULL), if(desk IS NULL, 'null_desk', NULL),
    if(ticker IS NULL, 'null_ticker', NULL), if(quantity IS NULL, 'null_quantity', NULL),
    if(price IS NULL, 'null_price', NULL), if(trade_type IS NULL, 'null_trade_type', NULL),
    if(count(trade_id) OVER (PARTITION BY trade_id) > 1, 'repeated_id', NULL),
    if(quantity <= 0, 'bad_quantity', NULL), if(price <= 0, 'bad_price', NULL),
    if(trade_type NOT IN ('BUY', 'SELL'), 'bad_trade_type', NULL)
) AS failed_checks
FROM trading_books
QUALIFY failed_checks != ''
