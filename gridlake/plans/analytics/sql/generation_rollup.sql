WITH amounts AS (
    SELECT split_part(zone, '-', 1) AS country, zone, date_trunc('month', datetime)::DATE AS month,
        source, mw
    FROM (${located_mix}) UNPIVOT INCLUDE NULLS (mw FOR source IN (${sources}))
),
totals AS (
    SELECT ['zone', 'country', 'all'][1 + grouping(zone) + grouping(country)] AS level,
        country, zone, month, source, coalesce(sum(mw), 0) AS mwh
    FROM amounts
    GROUP BY month, source, ROLLUP (country, zone)
)
SELECT *, mwh / nullif(sum(mwh) OVER (PARTITION BY level, country, zone, month), 0) AS share
FROM totals
