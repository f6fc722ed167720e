SELECT notes, count(*) AS trade_rows,
    list_transform(regexp_extract_all(notes, '[A-Za-z0-9]+'), lambda word: lower(word)) AS words
FROM trading_books
WHERE notes IS NOT NULL
GROUP BY notes
