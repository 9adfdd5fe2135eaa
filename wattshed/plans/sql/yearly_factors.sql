-- The emission factors dated 1 January, side by side.
SELECT year(effective_date) AS factor_year,
       max(emission_factor) FILTER (energy_source = 'Grid Electricity') AS grid_factor,
       max(emission_factor) FILTER (energy_source = 'Natural Gas') AS gas_factor
FROM dim_emission_factor
WHERE month(effective_date) = 1 AND day(effective_date) = 1
GROUP BY 1
