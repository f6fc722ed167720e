-- uses: int_equity_trade_pnl, int_fx_trade_pnl, fct_pnl_by_desk, fct_pnl_vs_target, fct_trader_drivers
SELECT *, if(failures = 0, 'pass', 'warn') AS status
FROM (
    SELECT 'int_trade_pnl', 'trade_id', 'relationships', count(trade_id)
    FROM int_trade_pnl ANTI JOIN trading_books USING (trade_id)
    UNION ALL
    SELECT 'int_equity_trade_pnl', 'trade_id', 'relationships', count(trade_id)
    FROM int_equity_trade_pnl ANTI JOIN int_trade_pnl USING (trade_id)
    UNION ALL
    SELECT 'int_fx_trade_pnl', 'trade_id', 'relationships', count(trade_id)
    FROM int_fx_trade_pnl ANTI JOIN int_trade_pnl USING (trade_id)
    UNION ALL
    SELECT 'fct_pnl_vs_target', 'desk', 'relationships', count(desk)
    FROM fct_pnl_vs_target ANTI JOIN weights_table USING (desk)
    UNION ALL
    SELECT 'fct_trader_drivers', 'trader_name', 'relationships', count(trader_name)
    FROM fct_trader_drivers ANTI JOIN trading_books USING (trader_name)
    UNION ALL
    SELECT 'fct_trader_drivers', 'trader_name', 'not_null', count(*) - count(trader_name) FROM fct_trader_drivers
    UNION ALL
    SELECT 'fct_pnl_by_desk', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('desk|trade_date|total_pnl')) FROM fct_pnl_by_desk) ON COLUMNS(*))
    UNION ALL
    SELECT 'fct_pnl_by_desk', 'desk', 'accepted_values', count(DISTINCT desk)
    FROM fct_pnl_by_desk
    WHERE desk NOT IN ('EQUITIES', 'FIXED_INCOME', 'FX', 'COMMODITIES', 'DERIVATIVES')
    UNION ALL
    SELECT 'fct_pnl_by_desk', 'desk,trade_date', 'unique_combination', count(*)
    FROM (SELECT desk, trade_date FROM fct_pnl_by_desk GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_pnl_by_desk', 'desk,ticker,trade_date', 'unique_combination', count(*)
    FROM (SELECT desk, ticker, trade_date FROM fct_pnl_by_desk GROUP BY ALL HAVING count(*) > 1)
) AS checks (model_name, column_name, check_kind, failures)
