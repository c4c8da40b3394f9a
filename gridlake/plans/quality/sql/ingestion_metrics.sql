WITH days AS (
    SELECT fetched_at::DATE AS date, signal, count(*) AS requests,
        count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
        count(*) FILTER (status = 429) AS rate_limited,
        count(*) FILTER (outcome = 'accepted') AS accepted,
        count(*) FILTER (status = 200 AND outcome <> 'accepted') AS rejected,
        coalesce(sum(history_records), 0)::BIGINT AS history_records,
        list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS durations
    FROM (${triaged})
    GROUP BY ALL
)
SELECT * EXCLUDE (durations),
    durations[(50 * len(durations) + 99) // 100] AS median_ms,
    durations[(95 * len(durations) + 99) // 100] AS p95_ms
FROM days
