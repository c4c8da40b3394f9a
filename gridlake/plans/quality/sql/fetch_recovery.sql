WITH attempts AS (
    SELECT *,
        count(*) FILTER (status = 200) OVER in_order AS successes_before,
        min(fetched_at) FILTER (status = 200)
            OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM (${responses})
    WINDOW in_order AS (PARTITION BY signal, zone ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, signal, zone,
    min(fetched_at) AS failed_at, count(*) AS failures,
    count(*) FILTER (status = 429) AS rate_limited, recovered_at,
    (epoch_us(recovered_at) - epoch_us(min(fetched_at))) / 1e6 AS outage_seconds
FROM attempts
WHERE status IS DISTINCT FROM 200
GROUP BY signal, zone, successes_before, recovered_at
