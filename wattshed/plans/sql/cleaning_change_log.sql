WITH kept AS ${kept_deliveries}
SELECT 1 AS step_no, 'drop_duplicates' AS step_name, duplicates AS rows_affected FROM ${reading_faults}
UNION ALL SELECT 2, 'null_negative_electricity', count(*) FROM kept WHERE electricity_kwh < 0
UNION ALL SELECT 3, 'cap_occupancy', count(*) FROM kept WHERE occupancy_rate > 1
UNION ALL SELECT 4, 'impute_electricity', count(*) FROM kept WHERE electricity_kwh IS NULL OR electricity_kwh < 0
UNION ALL SELECT 5, 'impute_gas', count(*) FROM kept WHERE natural_gas_kwh IS NULL
UNION ALL SELECT 6, 'impute_occupancy', count(*) FROM kept WHERE occupancy_rate IS NULL
UNION ALL SELECT 7, 'impute_temperature', count(*) FROM fact_weather WHERE temperature_f IS NULL
