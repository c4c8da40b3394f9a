WITH counted AS (
    SELECT datetime, 'stored' AS stage, power_mw FROM (${flow_rows})
    UNION ALL SELECT datetime, 'distinct', power_mw FROM (SELECT DISTINCT * FROM (${flow_rows}))
    UNION ALL SELECT datetime, 'current', power_mw FROM (${latest_flows})
)
SELECT datetime::DATE AS date,
    count(*) FILTER (stage = 'stored') AS rows_before,
    count(*) FILTER (stage = 'stored') - count(*) FILTER (stage = 'distinct') AS copies_removed,
    count(*) FILTER (stage = 'distinct') - count(*) FILTER (stage = 'current')
        AS superseded_removed,
    count(*) FILTER (stage = 'current') AS rows_after,
    sum(power_mw) FILTER (stage = 'current') AS mwh_after
FROM counted
GROUP BY ALL
