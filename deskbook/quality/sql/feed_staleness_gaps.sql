SELECT silent_from, silent_until, micros // 1000000 AS silent_seconds,
    if(micros > 6 * 3600e6, 'error', 'warn') AS status
FROM (
    SELECT received_at AS silent_from, lead(received_at) OVER (ORDER BY received_at) AS silent_until,
        epoch_us(silent_until) - epoch_us(silent_from) AS micros
    FROM trade_changes
)
WHERE micros > 2 * 3600e6
