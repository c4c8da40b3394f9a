WITH holes AS (
    SELECT *, lead(mw) OVER in_order AS end_mw,
        date_diff('hour', datetime, lead(datetime) OVER in_order)::INT - 1 AS hole_hours
    FROM (${source_values})
    WHERE datetime = date_trunc('hour', datetime)
    WINDOW in_order AS (PARTITION BY zone, source ORDER BY datetime)
    QUALIFY hole_hours BETWEEN 1 AND 6
)
SELECT zone, source, datetime + to_hours(step) AS datetime,
    mw + (end_mw - mw) * step / (hole_hours + 1) AS filled_mw, hole_hours
FROM (SELECT *, unnest(generate_series(1, hole_hours)) AS step FROM holes)
