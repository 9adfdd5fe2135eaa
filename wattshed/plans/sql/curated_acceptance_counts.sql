WITH counts AS (
    SELECT count(*) AS curated_rows,
           count(*) - count(DISTINCT (building_id, reading_date)) AS repeated_days,
           count(*) - count(electricity_kwh + natural_gas_kwh + renewable_kwh + peak_demand_kw + occupancy_rate
                            + operating_hours) AS missing_values,
           count(*) FILTER (least(electricity_kwh, natural_gas_kwh, renewable_kwh, peak_demand_kw, occupancy_rate,
                                  operating_hours) < 0) AS negative_values,
           count(*) FILTER (occupancy_rate > 1) AS occupancy_over_1,
           count(*) FILTER (is_statistical_outlier) AS statistical_outliers
    FROM ${curated_energy_load}
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE check_count)
