WITH newest AS (
    SELECT *, max(datetime) FILTER (isEstimated IS NOT TRUE) OVER (PARTITION BY zone) AS metered
    FROM (${mix_fetches})
    QUALIFY row_number() OVER (
        PARTITION BY zone ORDER BY datetime DESC, ingestion_timestamp DESC) = 1
)
SELECT zone, zoneName AS zone_name, datetime AS latest_hour, ingestion_timestamp, isEstimated,
    total_mw, metered AS latest_metered_hour,
    (epoch_us(max(datetime) OVER ()) - epoch_us(datetime)) / 36e8 AS hours_behind
FROM newest
LEFT JOIN zone_lookup USING (zone)
