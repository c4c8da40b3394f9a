SELECT date_trunc('month', datetime)::DATE AS month,
    split_part(from_zone, '-', 1) AS from_country, split_part(to_zone, '-', 1) AS to_country,
    sum(coalesce(export_mw, import_mw)) AS mwh, count(*) AS transfers,
    count(*) FILTER (export_mw IS NULL) AS importer_only
FROM (${transfers})
WHERE from_country <> to_country
GROUP BY ALL
