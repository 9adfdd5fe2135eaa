WITH counts AS (
    SELECT duplicates AS duplicate_rows_dropped,
           negative_electricity AS negative_electricity_corrected,
           occupancy_over_1 AS occupancy_over_1_capped,
           (SELECT count(*) FROM ${curated_energy_load} WHERE is_statistical_outlier) AS statistical_outliers_flagged
    FROM ${reading_faults}
)
SELECT 'fact_energy' AS table_name, * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE rows_affected)
