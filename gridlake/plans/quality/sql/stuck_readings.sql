WITH hours AS (
    SELECT *, datetime - to_hours(
        row_number() OVER (PARTITION BY zone, source, mw ORDER BY datetime)) AS run
    FROM (${source_values})
    WHERE mw > 0 AND datetime = date_trunc('hour', datetime)
)
SELECT zone, source, min(datetime) AS first_hour, max(datetime) AS last_hour, count(*) AS hours,
    mw AS value_mw
FROM hours
GROUP BY zone, source, mw, run
HAVING count(*) >= 6
