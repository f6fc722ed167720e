-- uses: valid_trades
WITH lots AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY desk, trader_name, ticker, trade_type ORDER BY trade_date, trade_id, price, quantity
        ROWS UNBOUNDED PRECEDING
    )::BIGINT AS last_unit
    FROM valid_trades
), shared_units AS (
    SELECT desk, trader_name, ticker, buy.trade_id AS buy_trade_id, sell.trade_id AS sell_trade_id,
        buy.trade_date AS buy_date, sell.trade_date AS sell_date, buy.price AS buy_price, sell.price AS sell_price,
        least(buy.last_unit, sell.last_unit) - greatest(buy.last_unit - buy.quantity, sell.last_unit - sell.quantity)
            AS quantity
    FROM lots buy JOIN lots sell USING (desk, trader_name, ticker)
    WHERE buy.trade_type = 'BUY' AND sell.trade_type = 'SELL'
)
SELECT *, ((sell_price - buy_price) * quantity)::DECIMAL(38, 4) AS pnl, (sell_date - buy_date)::INT AS holding_days
FROM shared_units
WHERE quantity > 0
