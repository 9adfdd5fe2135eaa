WITH compared AS (
    SELECT building_id, reading_date,
           CASE WHEN c.is_statistical_outlier IS NULL THEN 'rejected'
                WHEN abs(l.electricity_kwh - c.electricity_kwh) > 1e-6
                  OR abs(l.natural_gas_kwh - c.natural_gas_kwh) > 1e-6
                  OR abs(l.renewable_kwh - c.renewable_kwh) > 1e-6
                  OR abs(l.peak_demand_kw - c.peak_demand_kw) > 1e-6
                  OR abs(l.occupancy_rate - c.occupancy_rate) > 1e-6
                  OR abs(l.operating_hours - c.operating_hours) > 1e-6 THEN 'value'
                WHEN f.is_statistical_outlier <> c.is_statistical_outlier THEN 'flag' END AS difference,
           l.electricity_kwh AS cleaned_electricity_kwh, c.electricity_kwh AS curated_electricity_kwh,
           l.occupancy_rate AS cleaned_occupancy_rate, c.occupancy_rate AS curated_occupancy_rate
    FROM ${clean_energy_readings} l
    JOIN ${flag_statistical_outliers} f USING (building_id, reading_date)
    LEFT JOIN ${curated_energy_load} c USING (building_id, reading_date)
)
SELECT * FROM compared WHERE difference IS NOT NULL
