WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sound, zone, datetime
        ORDER BY ingestion_timestamp DESC, payload_id DESC, position DESC) AS place
    FROM (${mix_entries})
)
SELECT payload_id, zone,
    count(*) FILTER (sound AND place = 1) AS winning,
    count(*) FILTER (sound AND place > 1) AS superseded,
    count(*) FILTER (NOT sound) AS rejected,
    winning = 0 AS archivable
FROM ranked
GROUP BY payload_id, zone
