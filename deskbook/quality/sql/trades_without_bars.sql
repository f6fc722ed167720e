-- uses: desk_bars
SELECT *, CASE
        WHEN ticker IS NULL OR trade_date IS NULL THEN 'missing_key'
        WHEN trade_date < DATE '2024-01-01' THEN 'before_floor'
        WHEN NOT EXISTS (FROM desk_bars bar WHERE bar.desk = t.desk AND bar.ticker = t.ticker) THEN 'unknown_ticker'
        WHEN NOT EXISTS (FROM desk_bars bar WHERE bar.desk = t.desk AND bar.trade_date = t.trade_date)
            THEN 'market_closed'
        ELSE 'missing_bar'
    END AS reason
FROM (
    SELECT desk, ticker, trade_date, count(*) AS trade_rows
    FROM trading_books ANTI JOIN desk_bars USING (desk, ticker, trade_date)
    WHERE desk IN ('Equity Desk', 'FX Desk')
    GROUP BY ALL
) t
