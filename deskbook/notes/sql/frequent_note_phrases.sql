-- uses: note_phrases
SELECT row_number() OVER (ORDER BY count(*) DESC, phrase)::INT AS place,
    phrase, count(*) AS trade_rows, count(DISTINCT trader_name) AS traders
FROM trading_books JOIN note_phrases USING (notes) ANTI JOIN signal_phrases USING (phrase)
WHERE length > 1 AND NOT regexp_matches(phrase, '\b[0-9]+\b')
GROUP BY phrase
QUALIFY place <= 200
