-- uses: parsed_trade_lines
SELECT file_name,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    min(trade_date) FILTER (outcome = 'loaded') AS first_trade_date,
    max(trade_date) FILTER (outcome = 'loaded') AS last_trade_date,
    (sum(quantity) FILTER (outcome = 'loaded'))::BIGINT AS total_quantity
FROM parsed_trade_lines
GROUP BY ALL
