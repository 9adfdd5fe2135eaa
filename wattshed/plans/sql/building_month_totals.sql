-- Energy, carbon and cost per building and month.
SELECT *
FROM (
    SELECT building_id, building_type, city, month_start, sum(energy) AS energy, sum(carbon_kg) AS carbon_kg,
           sum(electricity_kwh) AS electricity_kwh, sum(renewable_kwh) AS renewable_kwh
    FROM ${carbon_readings}
    GROUP BY ALL
)
JOIN ${monthly_cost_table} USING (building_id, month_start)
