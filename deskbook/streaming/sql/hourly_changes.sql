SELECT make_timestamp(floor(epoch(changed_at) / 3600)::BIGINT * 3600000000) AS hour_start, change_type,
    count(*) AS changes,
    count(*) FILTER (delay > 2 * 3600) AS over_2_hours,
    count(*) FILTER (delay > 6 * 3600) AS over_6_hours,
    floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay FROM trade_changes)
GROUP BY ALL
