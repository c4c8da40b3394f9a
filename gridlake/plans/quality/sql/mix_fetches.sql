SELECT DISTINCT *, ${generation} AS total_mw
FROM (${mix_rows})
WHERE zone IS NOT NULL AND datetime IS NOT NULL
