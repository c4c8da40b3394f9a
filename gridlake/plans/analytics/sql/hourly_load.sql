SELECT zone, datetime,
    total_mw + ${storage_net} + coalesce(flows_imports, 0) - coalesce(flows_exports, 0) AS load_mw,
    load_mw - coalesce(wind, 0) - coalesce(solar, 0) AS residual_mw
FROM (${hourly_mix})
WHERE coalesce(${sources}) IS NOT NULL
