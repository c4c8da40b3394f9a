-- Select-list items over the ten source sums and total_mw.
round_even(
    COLUMNS('^(nuclear|geothermal|biomass|coal|wind|solar|hydro|gas|oil|unknown)$')
        / nullif(total_mw, 0) * 100 * 100, 0) / 100 AS "\1_pct"
