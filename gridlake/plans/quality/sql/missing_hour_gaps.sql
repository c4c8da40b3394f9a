WITH steps AS (
    SELECT *, lag(datetime) OVER (PARTITION BY signal, zone ORDER BY datetime) AS previous
    FROM (${present_hours})
)
SELECT signal, zone, previous + INTERVAL 1 HOUR AS gap_start, datetime - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', previous, datetime) - 1 AS missing_hours
FROM steps
WHERE missing_hours > 0
