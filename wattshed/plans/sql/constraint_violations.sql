WITH valid_ids AS (SELECT building_id FROM dim_building WHERE length(building_id) <= 10)
SELECT 'fact_energy' AS table_name, * FROM (UNPIVOT (
    SELECT
        count(*) - count(*) FILTER (record_id IS NOT NULL) AS record_id,
        count(*) - count(*) FILTER (building_id IN (FROM valid_ids)) AS building_id,
        count(*) - count(*) FILTER (reading_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31') AS reading_date,
        count(*) - count(*) FILTER (electricity_kwh >= 0) AS electricity_kwh,
        count(*) - count(*) FILTER (natural_gas_kwh >= 0) AS natural_gas_kwh,
        count(*) - count(*) FILTER (renewable_kwh >= 0) AS renewable_kwh,
        count(*) - count(*) FILTER (peak_demand_kw >= 0) AS peak_demand_kw,
        count(*) - count(*) FILTER (occupancy_rate BETWEEN 0 AND 1) AS occupancy_rate,
        count(*) - count(*) FILTER (operating_hours BETWEEN 0 AND 24) AS operating_hours,
        count(*) - count(*) FILTER (received_at IS NOT NULL) AS received_at
    FROM fact_energy
) ON COLUMNS(*) INTO NAME column_name VALUE violating_rows)
UNION ALL
SELECT 'dim_building' AS table_name, * FROM (UNPIVOT (
    SELECT
        count(*) - count(*) FILTER (length(building_id) <= 10) AS building_id,
        count(*) - count(*) FILTER (building_name IS NOT NULL) AS building_name,
        count(*) - count(*) FILTER (
            building_type IN ('Office', 'Retail', 'Hospital', 'School', 'Warehouse', 'Mixed-Use'))
            AS building_type,
        count(*) - count(*) FILTER (length(city) <= 50) AS city,
        count(*) - count(*) FILTER (floor_area_sqft > 0) AS floor_area_sqft,
        count(*) - count(*) FILTER (floors > 0) AS floors,
        count(*) - count(*) FILTER (year_built BETWEEN 1800 AND 2100) AS year_built,
        count(*) - count(*) FILTER (occupancy_capacity > 0) AS occupancy_capacity,
        count(*) - count(*) FILTER (has_solar IS NOT NULL) AS has_solar
    FROM dim_building
) ON COLUMNS(*) INTO NAME column_name VALUE violating_rows)
UNION ALL
SELECT 'fact_weather' AS table_name, * FROM (UNPIVOT (
    SELECT
        count(*) - count(*) FILTER (weather_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31') AS weather_date,
        count(*) - count(*) FILTER (length(city) <= 50) AS city,
        count(*) - count(*) FILTER (temperature_f IS NOT NULL) AS temperature_f,
        count(*) - count(*) FILTER (humidity_pct BETWEEN 0 AND 100) AS humidity_pct,
        count(*) - count(*) FILTER (rainfall_in >= 0) AS rainfall_in,
        count(*) - count(*) FILTER (wind_speed_mph >= 0) AS wind_speed_mph
    FROM fact_weather
) ON COLUMNS(*) INTO NAME column_name VALUE violating_rows)
UNION ALL
SELECT 'dim_emission_factor' AS table_name, * FROM (UNPIVOT (
    SELECT
        count(*) - count(*) FILTER (length(energy_source) <= 30) AS energy_source,
        count(*) - count(*) FILTER (emission_factor >= 0) AS emission_factor,
        count(*) - count(*) FILTER (effective_date IS NOT NULL) AS effective_date
    FROM dim_emission_factor
) ON COLUMNS(*) INTO NAME column_name VALUE violating_rows)
UNION ALL
SELECT 'fact_energy_cost' AS table_name, * FROM (UNPIVOT (
    SELECT
        count(*) - count(*) FILTER (month_start IS NOT NULL) AS month_start,
        count(*) - count(*) FILTER (building_id IN (FROM valid_ids)) AS building_id,
        count(*) - count(*) FILTER (electricity_price >= 0) AS electricity_price,
        count(*) - count(*) FILTER (gas_price >= 0) AS gas_price,
        count(*) - count(*) FILTER (demand_charge >= 0) AS demand_charge
    FROM fact_energy_cost
) ON COLUMNS(*) INTO NAME column_name VALUE violating_rows)
UNION ALL
SELECT 'fact_maintenance' AS table_name, * FROM (UNPIVOT (
    SELECT
        count(*) - count(*) FILTER (maintenance_id IS NOT NULL) AS maintenance_id,
        count(*) - count(*) FILTER (building_id IN (FROM valid_ids)) AS building_id,
        count(*) - count(*) FILTER (maintenance_date IS NOT NULL) AS maintenance_date,
        count(*) - count(*) FILTER (length(equipment_type) <= 30) AS equipment_type,
        count(*) - count(*) FILTER (issue_type IN ('Preventive', 'Corrective', 'Emergency')) AS issue_type,
        count(*) - count(*) FILTER (downtime_hours >= 0) AS downtime_hours,
        count(*) - count(*) FILTER (maintenance_cost >= 0) AS maintenance_cost
    FROM fact_maintenance
) ON COLUMNS(*) INTO NAME column_name VALUE violating_rows)
UNION ALL
SELECT 'fact_energy', 'building_day', duplicates FROM ${reading_faults}
