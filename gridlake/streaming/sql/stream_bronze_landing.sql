SELECT signal, zone, fetched_at::DATE AS ingestion_date,
    count(*) FILTER (outcome = 'accepted') AS landed,
    count(*) FILTER (outcome <> 'accepted') AS rejected,
    coalesce(sum(history_records), 0)::BIGINT AS history_records
FROM (${triaged})
WHERE signal IN ('mix', 'flows')
GROUP BY ALL
