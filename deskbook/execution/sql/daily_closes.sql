-- uses: desk_bars
SELECT desk, ticker, trade_date, max(day_close) AS day_close
FROM desk_bars
WHERE day_close > 0 AND ticker IS NOT NULL
GROUP BY ALL
