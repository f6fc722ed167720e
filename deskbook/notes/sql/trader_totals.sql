-- uses: trader_driver_stats
SELECT trader_name, sum(total_trades)::BIGINT AS total_trades FROM trader_driver_stats GROUP BY ALL
