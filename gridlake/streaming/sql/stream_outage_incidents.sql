WITH failures AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY signal ORDER BY fetched_at)
            + INTERVAL 10 MINUTE AS after_pause
    FROM (${responses})
    WHERE status IS DISTINCT FROM 200
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY signal ORDER BY fetched_at) AS incident
    FROM failures
)
SELECT signal, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
    count(*) FILTER (status IS NULL) AS timeouts, count(DISTINCT zone) AS zones
FROM numbered
GROUP BY signal, incident
