SELECT rule_set, table_name, column_name, found_value, count(*) AS row_count
FROM (
    SELECT 'trading_books', unnest(['desk', 'trade_type']), unnest([desk, trade_type]) FROM trading_books
    UNION ALL
    SELECT 'weights_table', unnest(['desk', 'region']), unnest([desk, region]) FROM weights_table
) AS found (table_name, column_name, found_value)
JOIN (VALUES
    ('declared', 'desk', ['EQUITIES', 'FIXED_INCOME', 'FX', 'COMMODITIES', 'DERIVATIVES']),
    ('declared', 'region', ['NORTH_AMERICA', 'EUROPE', 'ASIA_PACIFIC', 'EMERGING_MARKETS']),
    ('declared', 'trade_type', ['BUY', 'SELL']),
    ('used', 'desk', ['Equity Desk', 'FX Desk']),
    ('used', 'region', ['North America', 'Europe']),
    ('used', 'trade_type', ['BUY', 'SELL'])
) AS code_lists (rule_set, column_name, accepted) USING (column_name)
WHERE NOT list_contains(accepted, found_value)
GROUP BY ALL
