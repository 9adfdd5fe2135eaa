WITH years AS (
    SELECT year(reading_date)::INT AS calendar_year, sum(energy) AS total_kwh FROM ${site_readings} GROUP BY 1
)
SELECT *, 100 * (total_kwh / nullif(lag(total_kwh) OVER in_order, 0) - 1) AS yoy_pct_change,
       100 * (total_kwh / nullif(first_value(total_kwh) OVER in_order, 0) - 1) AS pct_change_since_first
FROM years
WINDOW in_order AS (ORDER BY calendar_year)
