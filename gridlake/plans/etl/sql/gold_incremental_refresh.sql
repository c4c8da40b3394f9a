SELECT zone, date, direction, flow_zone, ingestion_timestamp, mwh,
    EXISTS (
        SELECT 1 FROM (${flow_rows}) AS arrived
        WHERE arrived.ingestion_timestamp >= TIMESTAMP '2025-01-02'
            AND arrived.datetime::DATE IS NOT DISTINCT FROM gold.date
    ) AS refreshed
FROM (${daily_flow_sums}) AS gold
