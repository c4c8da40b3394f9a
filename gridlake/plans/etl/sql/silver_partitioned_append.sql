SELECT year(datetime)::INT AS year, month(datetime)::TINYINT AS month,
    day(datetime)::TINYINT AS day, count(*) AS row_count, count(DISTINCT zone) AS zone_count,
    sum(power_mw) AS power_mw_sum, max(ingestion_timestamp) AS last_ingestion
FROM (${flow_rows})
GROUP BY ALL
