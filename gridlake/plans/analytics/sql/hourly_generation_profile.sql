SELECT zone, source, CASE WHEN isodow(datetime) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
    hour(datetime)::INT AS hour_of_day, count(*) AS readings, avg(mw) AS mean_mw,
    stddev_samp(mw) AS stddev_mw, min(mw) AS min_mw, max(mw) AS max_mw
FROM (${source_values})
GROUP BY ALL
