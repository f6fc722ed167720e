SELECT *, if(failures = 0, 'pass', 'warn') AS status
FROM (
    SELECT 'trading_books', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['trade_id', 'trade_date'])) FROM trading_books) ON COLUMNS(*))
    UNION ALL
    SELECT 'us_stock_metrics', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['run_date', 'ticker'])) FROM us_stock_metrics) ON COLUMNS(*))
    UNION ALL
    SELECT 'forex_metrics', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('run_date|pair_name')) FROM forex_metrics) ON COLUMNS(*))
    UNION ALL
    SELECT 'weights_table', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM weights_table) ON COLUMNS(*))
    UNION ALL
    SELECT 'trading_books', 'trade_id', 'unique', count(trade_id)
    FROM (SELECT trade_id FROM trading_books GROUP BY ALL HAVING count(*) > 1)
) AS checks (table_name, column_name, check_kind, failures)
