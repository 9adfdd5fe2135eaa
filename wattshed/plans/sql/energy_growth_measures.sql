WITH months AS (SELECT building_id, month_start, sum(energy) AS total_kwh FROM ${site_readings} GROUP BY 1, 2)
SELECT m.*, m.total_kwh / nullif(month_before.total_kwh, 0) - 1 AS mom_growth,
       m.total_kwh / nullif(year_before.total_kwh, 0) - 1 AS yoy_growth
FROM months m
LEFT JOIN months month_before
    ON month_before.building_id = m.building_id AND month_before.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months year_before
    ON year_before.building_id = m.building_id AND year_before.month_start + INTERVAL 1 YEAR = m.month_start
