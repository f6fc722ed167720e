-- uses: position_mark_to_market, fx_usd_cross_rates
WITH exposures AS (
    SELECT held.run_date, desk, if(contains(ticker, '/'), 'Europe', 'North America') AS region,
        sum(abs(market_value)::DOUBLE * if(desk = 'FX Desk', usd_per_unit, 1)) AS exposure_usd
    FROM position_mark_to_market held
    LEFT JOIN fx_usd_cross_rates rate
        ON rate.run_date = held.run_date AND currency = regexp_extract(ticker, '(?s)/(.*)', 1)
    WHERE desk != 'FX Desk' OR usd_per_unit IS NOT NULL
    GROUP BY ALL
), targets AS (
    SELECT desk, region, max(target_allocation) AS target_allocation
    FROM weights_table
    WHERE target_allocation BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT exposures.*, exposure_usd / nullif(sum(exposure_usd) OVER whole_day, 0) AS actual_allocation,
    target_allocation, target_allocation * sum(exposure_usd) OVER whole_day - exposure_usd AS rebalance_usd
FROM exposures LEFT JOIN targets USING (desk, region)
WINDOW whole_day AS (PARTITION BY run_date)
