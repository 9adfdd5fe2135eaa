WITH readings AS ${carbon_readings},
sources AS (
    SELECT 'Electricity' AS source_name, sum((electricity_kwh - renewable_kwh) * grid_factor) AS total_co2e_kg
    FROM readings
    UNION ALL
    SELECT 'Natural Gas', sum(natural_gas_kwh * gas_factor) FROM readings
)
SELECT *, 100 * total_co2e_kg / nullif(sum(total_co2e_kg) OVER (), 0) AS share_pct FROM sources
