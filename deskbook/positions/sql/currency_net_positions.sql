-- uses: fx_usd_cross_rates
WITH fills AS (
    SELECT *, if(trade_type = 'BUY', quantity, -quantity) AS units
    FROM trading_books
    WHERE desk = 'FX Desk' AND quantity > 0 AND price > 0 AND trade_type IN ('BUY', 'SELL')
        AND regexp_full_match(ticker, '[A-Z]{3}/[A-Z]{3}') AND ticker[1:3] != ticker[5:7]
), moves AS (
    SELECT trade_date, ticker[1:3] AS currency, units::DECIMAL(38, 4) AS amount FROM fills
    UNION ALL
    SELECT trade_date, ticker[5:7], -units * price FROM fills
), balances AS (
    SELECT run_date, currency, sum(amount) AS net_amount
    FROM (SELECT DISTINCT run_date FROM fx_usd_cross_rates) JOIN moves ON trade_date <= run_date
    GROUP BY ALL
)
SELECT *, net_amount::DOUBLE * usd_per_unit AS net_usd
FROM (
    SELECT balances.*, if(currency = 'USD', 1, usd_per_unit) AS usd_per_unit
    FROM balances LEFT JOIN fx_usd_cross_rates USING (run_date, currency)
)
