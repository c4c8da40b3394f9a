WITH entries AS (
    SELECT * FROM (${response_entries}) WHERE sound
    UNION ALL BY NAME
    SELECT response_id, signal, body_zone AS zone,
        date_trunc('millisecond', fetched_at) AS ingestion_timestamp
    FROM (${triaged})
    WHERE history_records = 0
),
flow_values AS (
    SELECT *, flow.key AS item, try_cast(flow.value AS DOUBLE) AS mw
    FROM (
        SELECT *, unnest(map_entries(
            try_cast(json_extract(entry, '$.' || direction) AS MAP(VARCHAR, VARCHAR)))) AS flow
        FROM (SELECT *, unnest(['import', 'export']) AS direction FROM entries)
        WHERE signal = 'flows'
    )
    WHERE isfinite(mw)
    QUALIFY row_number() OVER (
        PARTITION BY zone, datetime, direction, item
        ORDER BY ingestion_timestamp DESC, response_id DESC, position DESC) = 1
),
mix_hours AS (
    SELECT * FROM entries WHERE signal = 'mix'
    QUALIFY row_number() OVER (
        PARTITION BY zone, datetime
        ORDER BY ingestion_timestamp DESC, response_id DESC, position DESC) = 1
),
source_sums AS (
    SELECT zone, datetime::DATE AS date, ingestion_timestamp, item,
        coalesce(sum(mw) FILTER (isfinite(mw)), 0) AS mwh
    FROM (
        SELECT *, try_cast(json_extract_string(entry, '$.mix.' || item) AS DOUBLE) AS mw
        FROM (
            SELECT *, unnest(['nuclear', 'geothermal', 'biomass', 'coal', 'wind',
                'solar', 'hydro', 'gas', 'oil', 'unknown']) AS item
            FROM mix_hours
        )
    )
    GROUP BY ALL
),
gold AS (
    SELECT direction || 's' AS report, zone, datetime::DATE AS date, ingestion_timestamp, item,
        sum(mw) AS amount
    FROM flow_values
    GROUP BY ALL
    UNION ALL
    SELECT 'relative_mix', zone, date, ingestion_timestamp, item,
        round_even(mwh / nullif(sum(mwh) OVER fetch_day, 0) * 100 * 100, 0) / 100
    FROM source_sums
    WINDOW fetch_day AS (PARTITION BY zone, date, ingestion_timestamp)
)
SELECT gold.*, zoneName AS zone_name
FROM gold
LEFT JOIN (${zone_dimension}) AS lookup ON lookup.zone = gold.zone
