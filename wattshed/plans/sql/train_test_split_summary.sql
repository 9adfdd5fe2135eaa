WITH split AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY building_id ORDER BY reading_date) <= 30 THEN 'warmup'
                   WHEN year(reading_date) < 2024 THEN 'train' ELSE 'test' END AS data_split
    FROM ${weather_readings}
)
SELECT data_split, count(reading_date) AS row_count,
       count(floor_area_sqft + floors + year_built + occupancy_capacity + has_solar::INT + temperature_f + humidity_pct)
           AS complete_rows,
       count(DISTINCT building_id) AS buildings, min(reading_date) AS first_date, max(reading_date) AS last_date
FROM (VALUES ('warmup'), ('train'), ('test')) names(data_split) LEFT JOIN split USING (data_split)
GROUP BY 1
