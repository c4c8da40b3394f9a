WITH days AS (
    SELECT zone, datetime::DATE AS date, source, coalesce(sum(mw), 0) AS mwh,
        sum(total_mw) AS total_mwh, count(*) AS hours
    FROM (${located_mix}) UNPIVOT INCLUDE NULLS (mw FOR source IN (${sources}))
    GROUP BY ALL
)
SELECT zone, date, source, mwh, mwh / nullif(total_mwh, 0) AS share, hours FROM days
