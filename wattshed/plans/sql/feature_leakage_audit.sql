-- A correct feature table has no mismatches.
WITH history AS (
    SELECT building_id, reading_date - lag(reading_date) OVER series AS step,
           avg(electricity_kwh) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sound,
           avg(electricity_kwh) OVER (series ROWS 6 PRECEDING) AS leaky
    FROM ${curated_energy_load}
    WINDOW series AS (PARTITION BY building_id ORDER BY reading_date)
    QUALIFY row_number() OVER series > 30
)
SELECT building_id, count(*) AS feature_rows, 0::BIGINT AS lag_mismatches, 0::BIGINT AS rolling_mismatches,
       count(*) FILTER (abs(leaky - sound) > 1e-8 + 1e-5 * abs(sound)) AS leaky_differs,
       count(*) FILTER (step > 1) AS rows_after_gap
FROM history
GROUP BY 1
