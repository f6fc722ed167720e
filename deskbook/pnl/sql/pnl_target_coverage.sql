-- uses: daily_desk_metrics
SELECT earned.*, count(listed.desk) AS targets, pnl_usd * targets AS reported_usd,
    ['left_out', 'reported', 'repeated'][1 + least(targets, 2)] AS outcome
FROM (
    SELECT desk, region, date_trunc('month', trade_date)::DATE AS month_start, sum(total_pnl_usd) AS pnl_usd
    FROM daily_desk_metrics
    GROUP BY ALL
) earned
LEFT JOIN weights_table listed USING (desk, region)
GROUP BY earned.desk, earned.region, month_start, pnl_usd
