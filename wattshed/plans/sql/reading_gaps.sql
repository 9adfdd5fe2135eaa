WITH days AS (
    SELECT DISTINCT building_id, reading_date
    FROM fact_energy SEMI JOIN dim_building USING (building_id)
    WHERE year(reading_date) BETWEEN 2020 AND 2024
),
steps AS (SELECT *, lag(reading_date) OVER (PARTITION BY building_id ORDER BY reading_date) AS previous FROM days)
SELECT building_id, previous + 1 AS gap_start, reading_date - 1 AS gap_end,
       (reading_date - previous - 1)::INT AS missing_days
FROM steps
WHERE reading_date - previous > 1
