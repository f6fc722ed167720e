-- uses: daily_closes, note_signal
WITH ahead AS (
    SELECT *, lead(day_close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY trade_date) AS later_close
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM daily_closes WHERE desk = 'Equity Desk')
)
SELECT phrase, horizon, count(*) AS trades, count(*) FILTER (pct > 0) AS hits, avg(pct) AS avg_return_pct
FROM (
    SELECT signal_answer AS phrase, horizon,
        CASE trade_type WHEN 'BUY' THEN 100 WHEN 'SELL' THEN -100 END * (later_close - day_close)::DOUBLE / day_close
            AS pct
    FROM trading_books JOIN ahead USING (desk, ticker, trade_date) JOIN note_signal USING (notes)
    WHERE phrases_found > 0
)
WHERE pct IS NOT NULL
GROUP BY ALL
