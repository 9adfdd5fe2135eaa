WITH cells AS (
    SELECT year(month_start) AS y, coalesce(city, '(all)') AS city_slicer, sum(energy) AS energy,
           sum(carbon_kg) AS carbon_kg, sum(total_cost) AS total_cost,
           sum(renewable_kwh) / nullif(sum(electricity_kwh), 0) AS renewable_share
    FROM ${building_month_totals}
    GROUP BY CUBE (year(month_start), city)
    HAVING count(*) > 0
),
areas AS (
    SELECT coalesce(city, '(all)') AS city_slicer, sum(floor_area_sqft) AS area FROM dim_building GROUP BY ROLLUP (city)
)
SELECT coalesce(c.y::VARCHAR, '(all)') AS year_slicer, c.city_slicer, c.energy AS total_energy_kwh,
       c.carbon_kg AS total_carbon_kg, c.total_cost, c.energy / nullif(area, 0) AS energy_intensity,
       c.renewable_share, c.energy / nullif(earlier.energy, 0) - 1 AS yoy_growth
FROM cells c
JOIN areas a ON a.city_slicer = c.city_slicer
LEFT JOIN cells earlier ON earlier.city_slicer = c.city_slicer AND earlier.y = c.y - 1
