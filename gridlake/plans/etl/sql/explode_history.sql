SELECT payload_id, position, zone, datetime, updatedAt, temporalGranularity, ingestion_timestamp,
    coalesce(entry.isEstimated, entry.mix.isEstimated) AS isEstimated,
    coalesce(entry.estimationMethod, entry.mix.estimationMethod) AS estimationMethod,
    coalesce(entry.breakdownType, entry.mix.breakdownType) AS breakdownType,
    entry.mix.nuclear, entry.mix.geothermal, entry.mix.biomass, entry.mix.coal, entry.mix.wind,
    entry.mix.solar, entry.mix.hydro, entry.mix.gas, entry.mix.oil, entry.mix."unknown",
    entry.mix."hydro storage".charge AS hydro_storage_charge,
    entry.mix."hydro storage".discharge AS hydro_storage_discharge,
    entry.mix."battery storage".charge AS battery_storage_charge,
    entry.mix."battery storage".discharge AS battery_storage_discharge,
    entry.mix.flows.imports AS flows_imports,
    entry.mix.flows.exports AS flows_exports
FROM (${mix_entries})
WHERE sound
