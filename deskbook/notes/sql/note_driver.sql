-- uses: note_signal
SELECT notes, trade_rows,
    coalesce(sum(weight) FILTER (driver = 'Market Signal'), 0)::BIGINT AS market_score,
    coalesce(sum(weight) FILTER (driver = 'Execution Strategy'), 0)::BIGINT AS execution_score,
    if(count(term) = 0, NULL, if(market_score >= execution_score, 'Market Signal', 'Execution Strategy'))
        AS trade_driver
FROM (
    SELECT notes, trade_rows,
        unnest(regexp_extract_all(notes || ': ' || signal_answer, '[A-Za-z0-9]+') || [NULL]) AS word
    FROM note_signal
)
LEFT JOIN driver_terms ON term = lower(word)
GROUP BY notes, trade_rows
