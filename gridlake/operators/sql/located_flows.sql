SELECT * FROM (${latest_flows}) WHERE zone IS NOT NULL AND datetime IS NOT NULL
