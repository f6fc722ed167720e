-- uses: desk_bars
SELECT desk, month_start, outcome, count(*) AS trade_rows
FROM (
    SELECT desk, date_trunc('month', trade_date)::DATE AS month_start, CASE
            WHEN desk IS NULL OR desk NOT IN ('Equity Desk', 'FX Desk') THEN 'other_desk'
            WHEN trade_type IS NULL OR trade_type NOT IN ('BUY', 'SELL') THEN 'bad_trade_type'
            WHEN trade_id IS NULL OR trade_date IS NULL OR trader_name IS NULL OR ticker IS NULL THEN 'missing_key'
            WHEN NOT EXISTS (
                FROM desk_bars bar WHERE bar.desk = t.desk AND bar.ticker = t.ticker AND bar.trade_date = t.trade_date
            ) THEN 'no_bar'
            WHEN NOT EXISTS (
                FROM trading_books other
                WHERE other.desk = t.desk AND other.trader_name = t.trader_name AND other.ticker = t.ticker
                    AND other.trade_type = if(t.trade_type = 'BUY', 'SELL', 'BUY')
                    AND (other.trade_date = t.trade_date
                        OR t.desk = 'Equity Desk' AND (other.trade_date > t.trade_date) = (t.trade_type = 'BUY'))
            ) THEN 'unpaired'
            ELSE 'covered'
        END AS outcome
    FROM trading_books t
)
GROUP BY ALL
