WITH readings AS ${carbon_readings},
axis AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM readings
)
SELECT month_start, count(DISTINCT building_id) AS buildings,
       coalesce(sum(electricity_kwh), 0) / 1000 AS electricity_mwh, coalesce(sum(natural_gas_kwh), 0) / 1000 AS gas_mwh,
       coalesce(sum(energy), 0) / 1000 AS total_mwh, coalesce(sum(carbon_kg), 0) / 1000 AS carbon_tonnes
FROM axis LEFT JOIN readings USING (month_start)
GROUP BY 1
