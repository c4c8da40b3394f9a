WITH days AS (
    SELECT zone, datetime::DATE AS date,
        coalesce(sum(list_sum([geothermal, biomass, wind, solar, hydro])), 0) AS renewable_mwh,
        sum(total_mw) AS total_mwh
    FROM (${located_mix})
    GROUP BY ALL
),
weeks AS (
    SELECT d.zone, d.date, count(*)::INT AS days_7d,
        CASE WHEN sum(w.total_mwh) > 0 THEN sum(w.renewable_mwh) / sum(w.total_mwh) END AS share_7d
    FROM days AS d
    JOIN days AS w ON w.zone = d.zone AND w.date BETWEEN d.date - 6 AND d.date
    GROUP BY ALL
)
SELECT days.*, CASE WHEN total_mwh > 0 THEN renewable_mwh / total_mwh END AS share,
    weeks.share_7d, weeks.days_7d, earlier.share_7d AS share_7d_week_before
FROM days
JOIN weeks ON weeks.zone = days.zone AND weeks.date = days.date
LEFT JOIN weeks AS earlier ON earlier.zone = days.zone AND earlier.date = days.date - 7
