SELECT 'mix' AS signal, payload_id, zone, ingestion_timestamp, source_url,
    len(history)::INT AS history_records,
    history[1].datetime AS first_datetime, history[-1].datetime AS last_datetime,
    coalesce(list_sum([
        list_count([
            e.mix.nuclear, e.mix.geothermal, e.mix.biomass, e.mix.coal, e.mix.wind,
            e.mix.solar, e.mix.hydro, e.mix.gas, e.mix.oil, e.mix."unknown",
            e.mix."hydro storage".charge, e.mix."hydro storage".discharge,
            e.mix."battery storage".charge, e.mix."battery storage".discharge,
            e.mix.flows.imports, e.mix.flows.exports])
        FOR e IN history]), 0)::BIGINT AS value_count
FROM mix_payloads
UNION ALL
SELECT 'flows', payload_id, zone, ingestion_timestamp, source_url,
    len(history)::INT, history[1].datetime, history[-1].datetime,
    coalesce(list_sum([
        list_count(list_concat(map_values(e."import"), map_values(e."export")))
        FOR e IN history]), 0)::BIGINT
FROM flow_payloads
