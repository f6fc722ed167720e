-- uses: stg_stock_metrics, stg_forex_metrics
WITH cells (model_name, column_name, cell) AS (
    SELECT 'stg_trading_books', *
    FROM (SELECT COLUMNS(* EXCLUDE (notes))::TEXT FROM trading_books) UNPIVOT INCLUDE NULLS (v FOR n IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_stock_metrics', *
    FROM (SELECT COLUMNS(*)::TEXT FROM stg_stock_metrics) UNPIVOT INCLUDE NULLS (v FOR n IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_forex_metrics', *
    FROM (SELECT COLUMNS(*)::TEXT FROM stg_forex_metrics) UNPIVOT INCLUDE NULLS (v FOR n IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_weights', *
    FROM (SELECT COLUMNS(*)::TEXT FROM weights_table) UNPIVOT INCLUDE NULLS (v FOR n IN (COLUMNS(*)))
), checks (model_name, column_name, check_kind, failures) AS (
    SELECT model_name, column_name, 'not_null', count(*) - count(cell) FROM cells GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'expression', count(*) FILTER (
        CASE column_name
            WHEN 'volume' THEN TRY_CAST(cell AS DOUBLE) < 0
            WHEN 'target_allocation' THEN TRY_CAST(cell AS DOUBLE) NOT BETWEEN 0 AND 1
            ELSE TRY_CAST(cell AS DOUBLE) <= 0
        END
    )
    FROM cells
    WHERE regexp_matches(column_name, 'quantity|price|_rate|volume|allocation')
    GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'accepted_values', count(DISTINCT cell) FILTER (NOT list_contains(accepted, cell))
    FROM cells
    JOIN (VALUES
        ('desk', ['EQUITIES', 'FIXED_INCOME', 'FX', 'COMMODITIES', 'DERIVATIVES']),
        ('region', ['NORTH_AMERICA', 'EUROPE', 'ASIA_PACIFIC', 'EMERGING_MARKETS']),
        ('trade_type', ['BUY', 'SELL'])
    ) AS code_lists (column_name, accepted) USING (column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'stg_trading_books', 'trade_id', 'unique', count(trade_id)
    FROM (SELECT trade_id FROM trading_books GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_stock_metrics', 'run_date,ticker', 'unique_combination', count(*)
    FROM (SELECT run_date, ticker FROM stg_stock_metrics GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_forex_metrics', 'run_date,currency_pair_name', 'unique_combination', count(*)
    FROM (SELECT run_date, currency_pair_name FROM stg_forex_metrics GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_weights', 'region,desk', 'unique_combination', count(*)
    FROM (SELECT region, desk FROM weights_table GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, if(failures = 0, 'pass', 'warn') AS status FROM checks
