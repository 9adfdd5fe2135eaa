WITH counts AS (
    SELECT count(*) FILTER (electricity_kwh IS NULL) AS missing_electricity,
           count(*) FILTER (natural_gas_kwh IS NULL) AS missing_gas,
           count(*) FILTER (occupancy_rate IS NULL) AS missing_occupancy,
           count(*) - count(DISTINCT (building_id, reading_date)) AS duplicates,
           count(*) FILTER (electricity_kwh < 0) AS negative_electricity,
           count(*) FILTER (occupancy_rate > 1) AS occupancy_over_1,
           (SELECT count(*) FROM ${clean_weather} WHERE temperature_f IS NULL) AS missing_temperature,
           (SELECT count(*) FROM ${flag_statistical_outliers} WHERE is_statistical_outlier) AS statistical_outliers
    FROM ${clean_energy_readings}
)
SELECT check_name, check_count AS rows_before, rows_after
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE rows_after)
LEFT JOIN ${raw_quality_profile} USING (check_name)
