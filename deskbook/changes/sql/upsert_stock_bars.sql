-- uses: stg_stock_metrics
SELECT *, NULL::BIGINT AS revision_id FROM stg_stock_metrics ANTI JOIN stock_revisions USING (ticker, run_date)
UNION ALL
SELECT run_date, ticker, open, high, low, close, volume, revision_id
FROM (SELECT DISTINCT ON (ticker, run_date) * FROM stock_revisions ORDER BY revised_at DESC, revision_id DESC)
WHERE run_date >= DATE '2024-01-01'
