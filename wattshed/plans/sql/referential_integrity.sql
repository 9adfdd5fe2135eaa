SELECT 'fact_energy.building_id' AS relationship, count(*) AS orphan_rows, count(DISTINCT building_id) AS orphan_keys
FROM fact_energy ANTI JOIN dim_building USING (building_id)
UNION ALL
SELECT 'fact_energy_cost.building_id', count(*), count(DISTINCT building_id)
FROM fact_energy_cost ANTI JOIN dim_building USING (building_id)
UNION ALL
SELECT 'fact_maintenance.building_id', count(*), count(DISTINCT building_id)
FROM fact_maintenance ANTI JOIN dim_building USING (building_id)
UNION ALL
SELECT 'fact_weather.city', count(*), count(DISTINCT city)
FROM fact_weather ANTI JOIN dim_building USING (city)
