-- uses: daily_closes
WITH positions AS (
    SELECT trader_name, ticker,
        sum(CASE trade_type WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END)::BIGINT AS held
    FROM trading_books
    WHERE desk = 'Equity Desk' AND trader_name IS NOT NULL AND ticker IS NOT NULL AND quantity > 0
    GROUP BY ALL
    HAVING held != 0
), moves AS (
    SELECT ticker, trade_date, day_close - lag(day_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS change
    FROM daily_closes
    WHERE desk = 'Equity Desk'
    QUALIFY change IS NOT NULL
), results AS (
    SELECT trader_name, count(*) AS open_positions,
        if(trade_date IS NULL, NULL, coalesce(sum(held * change), 0)) AS result
    FROM positions LEFT JOIN (SELECT DISTINCT trade_date FROM moves) ON true LEFT JOIN moves USING (ticker, trade_date)
    GROUP BY trader_name, trade_date
)
SELECT trader_name, open_positions, -list_sort(list(result))[(count(*) + 19) // 20] AS value_at_risk_usd,
    -min(result) AS worst_loss_usd
FROM results
GROUP BY ALL
