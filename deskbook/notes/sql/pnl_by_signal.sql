-- uses: int_trade_pnl, note_driver
SELECT desk, trade_type, if(phrases_found > 0, signal_answer, NULL) AS phrase, trade_driver,
    count(*) AS legs, count(DISTINCT trade_id) AS trades, count(*) FILTER (pnl_usd > 0) AS winning_legs,
    sum(pnl_usd) AS pnl_usd
FROM int_trade_pnl LEFT JOIN note_signal USING (notes) LEFT JOIN note_driver USING (notes)
WHERE trade_type IN ('BUY', 'SELL') AND pnl_usd IS NOT NULL
GROUP BY ALL
