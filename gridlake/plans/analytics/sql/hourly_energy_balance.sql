WITH mix AS (SELECT *, ${storage_net} AS storage_net_mw FROM (${located_mix})),
trade AS (
    SELECT zone, datetime, sum(import_mw - export_mw) AS by_borders
    FROM (${border_hours})
    GROUP BY ALL
)
SELECT zone, datetime, total_mw AS generation_mw, storage_net_mw,
    coalesce(by_borders, coalesce(flows_imports, 0) - coalesce(flows_exports, 0)) AS net_import_mw,
    CASE WHEN by_borders IS NULL THEN 'totals' ELSE 'borders' END AS trade_basis,
    total_mw + storage_net_mw + net_import_mw AS load_mw,
    load_mw - coalesce(wind, 0) - coalesce(solar, 0) AS residual_load_mw
FROM mix
FULL JOIN trade USING (zone, datetime)
