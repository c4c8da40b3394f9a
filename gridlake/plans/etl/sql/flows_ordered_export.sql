SELECT row_number() OVER (
        ORDER BY zone NULLS FIRST, datetime NULLS FIRST, direction, flow_zone) AS row_no,
    zone, datetime, direction, flow_zone, power_mw
FROM (${latest_flows})
