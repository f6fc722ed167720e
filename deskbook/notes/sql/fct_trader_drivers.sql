-- uses: trader_driver_stats
SELECT * EXCLUDE (whole),
    (((20000 * total_trades + whole) // (2 * whole))::INT * 0.01)::DECIMAL(18, 2) AS driver_percentage
FROM (SELECT *, sum(total_trades) OVER (PARTITION BY trader_name) AS whole FROM trader_driver_stats)
