SELECT from_zone, to_zone, datetime::DATE AS date,
    count(export_mw - import_mw) AS matched_hours,
    count(*) FILTER (import_mw IS NULL) AS exporter_only_hours,
    count(*) FILTER (export_mw IS NULL) AS importer_only_hours,
    coalesce(sum(export_mw) FILTER (import_mw IS NOT NULL), 0) AS exported_mwh,
    coalesce(sum(import_mw) FILTER (export_mw IS NOT NULL), 0) AS imported_mwh,
    max(abs(export_mw - import_mw)) AS max_gap_mw
FROM (${transfers})
GROUP BY ALL
