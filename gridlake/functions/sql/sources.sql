nuclear, geothermal, biomass, coal, wind, solar, hydro, gas, oil, "unknown"
