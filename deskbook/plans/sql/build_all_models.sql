-- uses: int_equity_trade_pnl, int_fx_trade_pnl, fct_pnl_by_desk, fct_pnl_vs_target, fct_trader_drivers
SELECT model_name,
    CASE model_name[1:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
    if(layer = 'staging', 'table', 'view') AS stored_as, row_count, control_usd
FROM (
    SELECT 'stg_trading_books', count(*), NULL FROM trading_books
    UNION ALL SELECT 'stg_stock_metrics', count(*), NULL FROM stg_stock_metrics
    UNION ALL SELECT 'stg_forex_metrics', count(*), NULL FROM stg_forex_metrics
    UNION ALL SELECT 'stg_weights', count(*), NULL FROM weights_table
    UNION ALL SELECT 'int_equity_trade_pnl', count(*), sum(pnl_usd) FROM int_equity_trade_pnl
    UNION ALL SELECT 'int_fx_trade_pnl', count(*), sum(pnl_usd) FROM int_fx_trade_pnl
    UNION ALL SELECT 'int_trade_pnl', count(*), sum(pnl_usd) FROM int_trade_pnl
    UNION ALL SELECT 'int_extracted_entities', count(*), NULL FROM int_extracted_entities
    UNION ALL SELECT 'fct_pnl_by_desk', count(*), sum(total_pnl_usd) FROM fct_pnl_by_desk
    UNION ALL SELECT 'fct_pnl_vs_target', count(*), sum(portfolio_value_usd) FROM fct_pnl_vs_target
    UNION ALL SELECT 'fct_trader_drivers', count(*), NULL FROM fct_trader_drivers
) AS totals (model_name, row_count, control_usd)
