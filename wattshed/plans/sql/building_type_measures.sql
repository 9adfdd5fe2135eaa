WITH types AS (
    SELECT building_type, sum(energy) AS total_energy_kwh, sum(energy) / count(DISTINCT reading_date) AS avg_daily_kwh,
           max(peak_demand_kw) AS peak_demand_kw,
           sum((electricity_kwh - renewable_kwh) * coalesce(grid_factor, 0)) AS electricity_carbon_kg,
           sum(natural_gas_kwh * coalesce(gas_factor, 0)) AS gas_carbon_kg,
           electricity_carbon_kg + gas_carbon_kg AS total_carbon_kg,
           sum(renewable_kwh * coalesce(grid_factor, 0)) AS avoided_carbon_kg,
           sum(renewable_kwh) / nullif(sum(electricity_kwh), 0) AS renewable_share
    FROM ${carbon_readings}
    GROUP BY 1
),
areas AS (SELECT building_type, nullif(sum(floor_area_sqft), 0) AS area FROM dim_building GROUP BY 1)
SELECT types.* EXCLUDE (renewable_share), total_energy_kwh / area AS energy_intensity,
       total_carbon_kg / area AS carbon_intensity, renewable_share
FROM types JOIN areas USING (building_type)
