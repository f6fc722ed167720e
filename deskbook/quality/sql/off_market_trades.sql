-- uses: desk_bars
SELECT trade.* EXCLUDE (trade_type, notes), day_low, day_high,
    100 * if(price < day_low, (price - day_low) / day_low, (price - day_high) / day_high) AS deviation_pct
FROM trading_books trade
JOIN (
    SELECT desk, ticker, trade_date, min(day_low) AS day_low, max(day_high) AS day_high
    FROM desk_bars
    WHERE 0 < day_low AND day_low <= day_high
    GROUP BY ALL
) USING (desk, ticker, trade_date)
WHERE price NOT BETWEEN day_low AND day_high
