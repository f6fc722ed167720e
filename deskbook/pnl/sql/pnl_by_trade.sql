-- uses: int_trade_pnl
SELECT trade_id, desk, legs, count(*) // legs AS pairs, count(*) AS row_count, sum(pnl_usd) AS pnl_usd
FROM int_trade_pnl
JOIN (SELECT trade_id, desk, count(*) AS legs FROM trade_vs_market GROUP BY ALL) USING (trade_id, desk)
GROUP BY trade_id, desk, legs
