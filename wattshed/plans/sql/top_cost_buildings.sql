SELECT row_number() OVER (ORDER BY total_cost DESC NULLS LAST, building_id)::INT AS place, *
FROM ${building_costs}
ORDER BY place
LIMIT 10
