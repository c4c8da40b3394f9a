WITH flows AS (${located_flows})
SELECT * FROM (
    SELECT zone AS from_zone, flow_zone AS to_zone, datetime, power_mw AS export_mw
    FROM flows WHERE direction = 'export'
)
FULL JOIN (
    SELECT flow_zone AS from_zone, zone AS to_zone, datetime, power_mw AS import_mw
    FROM flows WHERE direction = 'import'
) USING (from_zone, to_zone, datetime)
