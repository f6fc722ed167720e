SELECT buy.trade_id AS buy_trade_id, buy.trade_date AS buy_date, trader_name, desk, ticker, buy.quantity,
    buy.price AS buy_price, sell.trade_id AS sell_trade_id, sell.trade_date AS sell_date, sell.price AS sell_price,
    sell.notes AS sell_notes, (buy.quantity * (sell.price::DECIMAL(19, 4) - buy.price))::DECIMAL(38, 4) AS pnl
FROM (FROM trading_books WHERE trade_type = 'BUY') buy
JOIN (FROM trading_books WHERE trade_type = 'SELL') sell USING (desk, trader_name, ticker)
WHERE buy.trade_date <= sell.trade_date
