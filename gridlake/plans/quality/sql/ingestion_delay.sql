WITH hours AS (
    SELECT zone, datetime, min(delay) AS first_delay,
        min(delay) FILTER (isEstimated IS NOT TRUE) AS metered_delay
    FROM (
        SELECT *, (epoch_us(ingestion_timestamp) - epoch_us(datetime)) / 6e7 AS delay
        FROM (${mix_rows})
    )
    WHERE zone IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
)
SELECT zone, datetime::DATE AS date, count(*) AS hours,
    count(*) FILTER (first_delay > 1440) AS late_hours,
    count(*) FILTER (metered_delay IS NULL) AS never_metered,
    avg(first_delay) AS mean_delay_minutes, max(first_delay) AS max_delay_minutes,
    avg(metered_delay) AS mean_metered_minutes
FROM hours
GROUP BY ALL
