-- uses: valid_trades, daily_closes
SELECT desk, ticker, bar.trade_date AS run_date, day_close,
    sum(if(trade_type = 'BUY', quantity, -quantity))::BIGINT AS net_quantity,
    sum(if(trade_type = 'BUY', -quantity, quantity) * price) AS net_cash,
    (net_quantity * day_close)::DECIMAL(38, 4) AS market_value,
    net_cash + market_value AS total_pnl
FROM daily_closes bar JOIN valid_trades trade USING (desk, ticker)
WHERE trade.trade_date <= bar.trade_date
GROUP BY desk, ticker, bar.trade_date, day_close
