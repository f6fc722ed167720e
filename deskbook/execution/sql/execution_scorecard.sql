-- uses: trade_vs_market
SELECT *, rank() OVER (PARTITION BY desk ORDER BY median_vs_close_pct DESC) AS desk_rank
FROM (
    SELECT desk, trader_name, count(*) AS trades,
        avg((price_performance = 'Best price of day')::INT) AS best_share,
        avg((price_performance = 'Worst price of day')::INT) AS worst_share,
        sum(vs_close_performance_pct * quantity)::DOUBLE / sum(quantity) AS weighted_vs_close_pct,
        median(vs_close_performance_pct::DECIMAL(18, 4))::DECIMAL(18, 4) AS median_vs_close_pct
    FROM trade_vs_market
    WHERE trader_name IS NOT NULL AND quantity > 0 AND vs_close_performance_pct IS NOT NULL
    GROUP BY ALL
)
