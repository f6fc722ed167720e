-- uses: matched_pnl
SELECT desk, month_start,
    row_number() OVER (PARTITION BY desk, month_start ORDER BY total DESC, trader_name)::INT AS place,
    trader_name, pairs, winning_pairs, total AS pnl_usd
FROM (
    SELECT desk, date_trunc('month', sell_date)::DATE AS month_start, trader_name,
        count(*) AS pairs, count(*) FILTER (pnl_usd > 0) AS winning_pairs, sum(pnl_usd) AS total
    FROM matched_pnl
    WHERE pnl_usd IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
