-- uses: desk_bars
-- Every trade of the two desks with each bar of its day, or once without one. Percentages are rounded in integers.
WITH priced AS (
    SELECT t.* RENAME (price AS trade_price), b.day_open, b.day_close, b.desk IS NOT NULL AS has_bar,
        CASE trade_type WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS side,
        (price * 10000::BIGINT)::HUGEINT AS p,
        (day_open * 10000::BIGINT)::HUGEINT AS o,
        (day_close * 10000::BIGINT)::HUGEINT AS c
    FROM trading_books t LEFT JOIN desk_bars b USING (desk, ticker, trade_date)
    WHERE t.desk IN ('Equity Desk', 'FX Desk')
), rounded AS (
    SELECT *, side * (o - p) AS on_open, side * (c - p) AS on_close,
        list_transform(
            [[on_open, o], [on_close, c], [c - o, o], if(side = 1, [on_close, p], [on_open, o])],
            lambda q: (sign(q[1]) * sign(q[2]) * ((20000 * abs(q[1]) + abs(q[2])) // nullif(2 * abs(q[2]), 0)))
                ::DECIMAL(18, 0) * 0.01
        ) AS pct
    FROM priced
)
SELECT * EXCLUDE (side, p, o, c, on_open, on_close, pct),
    pct[1]::DECIMAL(18, 2) AS vs_open_performance_pct,
    pct[2]::DECIMAL(18, 2) AS vs_close_performance_pct,
    pct[3]::DECIMAL(18, 2) AS market_daily_performance_pct,
    CASE WHEN on_open > 0 THEN 'Better than open' WHEN on_open < 0 THEN 'Worse than open'
        WHEN side IS NOT NULL THEN 'Equal to open' END AS vs_open_price,
    CASE WHEN on_close > 0 THEN 'Better than close' WHEN on_close < 0 THEN 'Worse than close'
        WHEN side IS NOT NULL THEN 'Equal to close' END AS vs_close_price,
    CASE WHEN on_open > 0 AND on_close > 0 THEN 'Best price of day'
        WHEN on_open < 0 AND on_close < 0 THEN 'Worst price of day'
        WHEN side IS NOT NULL THEN 'Middle price of day' END AS price_performance,
    pct[4]::DECIMAL(18, 2) AS relative_performance_pct
FROM rounded
