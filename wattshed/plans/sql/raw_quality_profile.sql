WITH faults AS ${reading_faults}
SELECT 'fact_energy' AS table_name, * FROM (UNPIVOT faults ON COLUMNS(*) INTO NAME check_name VALUE check_count)
UNION ALL SELECT 'fact_weather', 'missing_temperature', count(*) - count(temperature_f) FROM fact_weather
UNION ALL SELECT 'dim_building', 'distinct_building_types', count(DISTINCT building_type) FROM dim_building
UNION ALL SELECT 'dim_building', 'distinct_cities', count(DISTINCT city) FROM dim_building
