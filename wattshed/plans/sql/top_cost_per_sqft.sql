SELECT row_number() OVER (ORDER BY cost_per_sqft DESC NULLS LAST, building_id)::INT AS place, *
FROM ${building_costs}
WHERE cost_per_sqft IS NOT NULL
ORDER BY place
LIMIT 10
