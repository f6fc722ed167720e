WITH trading_books AS (SELECT * FROM note_labels)
SELECT driver_label, trade_driver, count(*) AS reviews, avg(abs(sentiment - sentiment_label)) AS sentiment_error,
    count(signal_label) AS marked_signals,
    count(*) FILTER (
        signal_answer IN (FROM signal_phrases)
        AND signal_answer = lower(array_to_string(regexp_extract_all(signal_label, '[A-Za-z0-9]+'), ' '))
    ) AS signals_found
FROM ({int_extracted_entities})
GROUP BY driver_label, trade_driver
