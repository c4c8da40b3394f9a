SELECT *, ${generation} AS total_mw
FROM (${latest_mix})
WHERE zone IS NOT NULL AND datetime IS NOT NULL
