WITH hours AS (
    SELECT zone, datetime, datetime::DATE AS date, bool_or(signal = 'mix') AS in_mix,
        bool_or(signal = 'flows') AS in_flows, bool_or(isEstimated) AS estimated
    FROM (${present_hours})
    LEFT JOIN (${latest_mix}) USING (zone, datetime)
    GROUP BY ALL
),
calendar AS (
    SELECT zone, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM hours
    GROUP BY zone
)
SELECT zone, date,
    count(*) FILTER (in_mix)::INT AS mix_hours,
    count(*) FILTER (in_flows)::INT AS flow_hours,
    count(*) FILTER (in_mix AND in_flows)::INT AS both_hours,
    count(*) FILTER (estimated)::INT AS estimated_hours,
    both_hours = 24 AS complete
FROM calendar
LEFT JOIN hours USING (zone, date)
GROUP BY zone, date
