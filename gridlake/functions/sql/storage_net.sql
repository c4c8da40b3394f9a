(coalesce(hydro_storage_discharge, 0) + coalesce(battery_storage_discharge, 0)
    - coalesce(hydro_storage_charge, 0) - coalesce(battery_storage_charge, 0))
