-- uses: note_phrases
SELECT notes, trade_rows, count(phrase) AS phrases_found,
    coalesce(first(phrase ORDER BY length(phrase) DESC, phrase), notes) AS signal_answer,
    length(signal_answer) / nullif(length(notes), 0) AS score
FROM note_words LEFT JOIN (SELECT notes, phrase FROM note_phrases JOIN signal_phrases USING (phrase)) USING (notes)
GROUP BY notes, trade_rows
