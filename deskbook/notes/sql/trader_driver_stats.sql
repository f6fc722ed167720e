-- uses: int_extracted_entities
SELECT trader_name, trade_driver, count(*) AS total_trades, list_sort(list(DISTINCT signal_answer)) AS signals_used
FROM int_extracted_entities
WHERE trader_name IS NOT NULL AND trade_driver IS NOT NULL
GROUP BY ALL
