-- uses: corrected_trading_books
SELECT *, notes NOT IN (SELECT notes FROM trading_books WHERE notes IS NOT NULL) AS newly_scored
FROM (WITH trading_books AS (FROM corrected_trading_books) SELECT * FROM ({int_extracted_entities}))
