WITH hours AS (
    SELECT * FROM (${hourly_mix})
    WHERE isEstimated IS NOT TRUE AND coalesce(${sources}) IS NOT NULL
),
amounts AS (
    SELECT zone, datetime, source, total_mw, coalesce(mw, 0) AS mw
    FROM hours UNPIVOT INCLUDE NULLS (mw FOR source IN (${sources}))
),
changes AS (
    SELECT a.zone, a.source, a.total_mw - b.total_mw AS x, a.mw - b.mw AS y
    FROM amounts AS a
    JOIN amounts AS b
        ON b.zone = a.zone AND b.source = a.source AND b.datetime = a.datetime - INTERVAL 1 HOUR
)
SELECT zone, source, count(*) AS samples,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(x, y), 2) END AS r_squared
FROM changes
GROUP BY zone, source
HAVING count(*) >= 24
