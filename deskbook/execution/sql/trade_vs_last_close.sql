-- uses: daily_closes
SELECT trade_id, t.trade_date, trader_name, t.desk, t.ticker, trade_type, price,
    c.trade_date AS bar_date, day_close AS last_close, (t.trade_date - c.trade_date)::INT AS age_days,
    CASE trade_type WHEN 'BUY' THEN 100 WHEN 'SELL' THEN -100 END * (day_close - price)::DOUBLE / day_close
        AS vs_last_close_pct
FROM trading_books t
ASOF LEFT JOIN daily_closes c ON t.desk = c.desk AND t.ticker = c.ticker AND t.trade_date >= c.trade_date
WHERE t.desk IN ('Equity Desk', 'FX Desk')
