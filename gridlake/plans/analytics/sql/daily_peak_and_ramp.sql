WITH loads AS (${hourly_load}),
ramps AS (
    SELECT loads.*, loads.residual_mw - earlier.residual_mw AS ramp
    FROM loads
    LEFT JOIN loads AS earlier
        ON earlier.zone = loads.zone AND earlier.datetime = loads.datetime - INTERVAL 1 HOUR
)
SELECT zone, datetime::DATE AS date, max(load_mw) AS peak_load_mw,
    first(datetime ORDER BY load_mw DESC, datetime) AS peak_hour, max(ramp) AS max_ramp_mw,
    first(datetime ORDER BY ramp DESC, datetime) FILTER (ramp IS NOT NULL) AS ramp_hour
FROM ramps
GROUP BY ALL
