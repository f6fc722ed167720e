-- uses: stg_stock_metrics, stg_forex_metrics
SELECT *
FROM (SELECT 'Equity Desk', * FROM stg_stock_metrics UNION ALL SELECT 'FX Desk', *, NULL FROM stg_forex_metrics)
    AS bars (desk, trade_date, ticker, day_open, day_high, day_low, day_close, volume)
