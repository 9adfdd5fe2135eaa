SELECT building_id, b.building_type, b.city, e.place AS energy_place, c.place AS cost_place, o.place AS outlier_place,
       (e.place IS NOT NULL)::INT + (c.place IS NOT NULL)::INT + (o.place IS NOT NULL)::INT AS list_count
FROM dim_building b
LEFT JOIN ${top_consumers} e USING (building_id)
LEFT JOIN ${top_cost_buildings} c USING (building_id)
LEFT JOIN ${unusual_consumption_buildings} o USING (building_id)
WHERE list_count > 0
