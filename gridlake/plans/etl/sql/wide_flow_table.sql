-- Going wide and back loses nothing, so the result is the zone's Silver flows.
SELECT zone, datetime, direction, flow_zone, power_mw FROM (${silver_flows}) WHERE zone = 'XHUB'
