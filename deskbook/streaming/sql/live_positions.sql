-- uses: merge_trade_changes
SELECT desk, trader_name, ticker, count(*) AS trades,
    sum(if(trade_type = 'BUY', quantity, -quantity))::BIGINT AS net_quantity,
    sum(if(trade_type = 'BUY', -quantity, quantity) * price) AS net_cash
FROM merge_trade_changes
WHERE desk IS NOT NULL AND trader_name IS NOT NULL AND ticker IS NOT NULL
    AND quantity > 0 AND price > 0 AND trade_type IN ('BUY', 'SELL')
GROUP BY ALL
