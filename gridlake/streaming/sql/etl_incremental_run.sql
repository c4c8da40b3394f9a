SELECT * EXCLUDE (zone_name) FROM (${etl_full_run})
