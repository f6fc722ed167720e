-- uses: note_words
SELECT notes, trade_rows,
    coalesce(sum(weight) FILTER (weight > 0), 0)::BIGINT AS positive_weight,
    coalesce(sum(-weight) FILTER (weight < 0), 0)::BIGINT AS negative_weight,
    coalesce(sum(weight) / nullif(sum(abs(weight)), 0), 0) AS sentiment
FROM (SELECT notes, trade_rows, unnest(words || [NULL]) AS term FROM note_words) LEFT JOIN sentiment_terms USING (term)
GROUP BY notes, trade_rows
