-- To be embedded where old_figures and new_figures are two states of the desk P&L.
SELECT desk, ticker, trade_date,
    if(was.region IS NULL, 'added', if(now.region IS NULL, 'removed', 'changed')) AS restatement,
    was.total_trades AS old_trades, now.total_trades AS new_trades,
    was.total_pnl_usd AS old_pnl_usd, now.total_pnl_usd AS new_pnl_usd,
    coalesce(new_pnl_usd, 0) - coalesce(old_pnl_usd, 0) AS difference_usd
FROM old_figures was FULL JOIN new_figures now USING (desk, ticker, trade_date)
WHERE old_trades IS DISTINCT FROM new_trades OR old_pnl_usd IS DISTINCT FROM new_pnl_usd
