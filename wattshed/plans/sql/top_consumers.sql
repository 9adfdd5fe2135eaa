WITH totals AS (
    SELECT building_id, building_name, building_type, city, sum(energy) AS total_kwh FROM ${site_readings} GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_kwh DESC NULLS LAST, building_id)::INT AS place, *
FROM totals
ORDER BY place
LIMIT 10
