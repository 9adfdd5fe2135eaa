-- Each building's mean over its years of energy per square foot.
WITH years AS (
    SELECT building_id, building_name, building_type, year(reading_date), sum(energy) / max(floor_area_sqft) AS eui
    FROM ${site_readings}
    WHERE floor_area_sqft > 0
    GROUP BY ALL
)
SELECT building_id, building_name, building_type, avg(eui) AS avg_annual_eui FROM years GROUP BY ALL
