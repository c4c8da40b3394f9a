${sources},
hydro_storage_charge, hydro_storage_discharge, battery_storage_charge, battery_storage_discharge,
flows_imports, flows_exports
