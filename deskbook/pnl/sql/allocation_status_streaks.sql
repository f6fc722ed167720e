-- uses: fct_pnl_vs_target
SELECT desk, region, target_allocation, min(trade_date) AS first_date, max(trade_date) AS last_date, allocation_status,
    count(DISTINCT trade_date) AS report_days, max(abs(allocation_variance)) AS max_abs_variance
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY desk, region, target_allocation ORDER BY trade_date)
        - dense_rank() OVER (PARTITION BY desk, region, target_allocation, allocation_status ORDER BY trade_date)
        AS streak
    FROM fct_pnl_vs_target
    WHERE target_allocation IS NOT NULL
)
GROUP BY desk, region, target_allocation, allocation_status, streak
