-- uses: stg_stock_metrics, stg_forex_metrics
SELECT *
FROM (
    SELECT 'trading_books', trade_id, NULL, NULL, count(*), count(DISTINCT trade)
    FROM trading_books trade WHERE trade_id IS NOT NULL GROUP BY trade_id
    UNION ALL
    SELECT 'us_stock_metrics', NULL, run_date, ticker, count(*), count(DISTINCT bar)
    FROM stg_stock_metrics bar GROUP BY run_date, ticker
    UNION ALL
    SELECT 'forex_metrics', NULL, run_date, currency_pair_name, count(*), count(DISTINCT bar)
    FROM stg_forex_metrics bar GROUP BY run_date, currency_pair_name
) AS counted (table_name, trade_id, run_date, ticker, row_count, distinct_rows)
WHERE row_count > 1
