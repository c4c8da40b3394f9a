SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(shift) AS window_start, signal,
    count(*) AS requests, count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (status = 429) AS rate_limited, failed / requests AS failure_rate,
    avg(duration_ms) AS mean_duration_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM (${responses}))
GROUP BY window_start, signal
