-- uses: trade_vs_market, note_driver
SELECT trader_name,
    avg((trade_type = 'BUY')::INT) AS buy_share,
    avg((price_performance = 'Best price of day')::INT) AS best_share,
    avg((price_performance = 'Worst price of day')::INT) AS worst_share,
    avg((trade_driver IS NOT DISTINCT FROM 'Market Signal')::INT) AS market_share
FROM trade_vs_market LEFT JOIN note_driver USING (notes)
WHERE trader_name IS NOT NULL AND trade_type IN ('BUY', 'SELL')
GROUP BY ALL
HAVING count(*) >= 10
