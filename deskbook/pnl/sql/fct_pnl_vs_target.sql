-- uses: portfolio_value, total_portfolio_value
SELECT trade_date, desk, region, target_allocation, portfolio_value_usd, total_portfolio_value_usd,
    portfolio_vs_open_performance, portfolio_vs_close_performance, portfolio_market_performance,
    portfolio_relative_performance, total_best_price_trades, total_worst_price_trades, total_middle_price_trades,
    portfolio_value_usd::DOUBLE / nullif(total_portfolio_value_usd, 0)::DOUBLE AS actual_allocation,
    actual_allocation - target_allocation AS allocation_variance,
    CASE sign(allocation_variance) WHEN 1 THEN 'Overweight' WHEN -1 THEN 'Underweight' ELSE 'On Target' END
        AS allocation_status
FROM portfolio_value JOIN total_portfolio_value USING (trade_date) JOIN weights_table USING (desk, region)
