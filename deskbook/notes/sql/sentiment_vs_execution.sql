-- uses: trade_vs_market, note_sentiment
SELECT desk, date_trunc('month', trade_date)::DATE AS month_start, trade_type, count(*) AS trades,
    avg(pct) FILTER (sentiment > 0) AS avg_pct_when_positive,
    avg(pct) FILTER (sentiment = 0) AS avg_pct_when_neutral,
    avg(pct) FILTER (sentiment < 0) AS avg_pct_when_negative,
    if(count(DISTINCT sentiment) > 1 AND count(DISTINCT pct) > 1, corr(sentiment, pct), NULL) AS correlation
FROM (SELECT *, relative_performance_pct AS pct FROM trade_vs_market) JOIN note_sentiment USING (notes)
WHERE pct IS NOT NULL
GROUP BY ALL
