WITH centred AS (
    SELECT *, median(mw) OVER (PARTITION BY zone, source, hour(datetime)) AS median_mw
    FROM (${source_values})
)
SELECT zone, datetime, source, mw AS value_mw, median_mw,
    median(abs(mw - median_mw)) OVER peers AS mad_mw
FROM centred
WINDOW peers AS (PARTITION BY zone, source, hour(datetime))
QUALIFY count(*) OVER peers >= 5 AND mad_mw > 0 AND abs(mw - median_mw) > 10 * mad_mw
