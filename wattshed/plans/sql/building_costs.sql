-- The summed bills of every building that has any.
SELECT building_id, building_name, city, sum(total_cost) AS total_cost,
       sum(total_cost) / max(floor_area_sqft) FILTER (floor_area_sqft > 0) AS cost_per_sqft
FROM ${monthly_cost_table} JOIN dim_building USING (building_id)
WHERE total_cost IS NOT NULL
GROUP BY 1, 2, 3
