WITH in_time AS (SELECT * FROM fact_energy WHERE received_at < TIMESTAMP '2024-01-02'),
closed AS (WITH fact_energy AS (SELECT * FROM in_time) SELECT * FROM ${billed_readings}),
restated AS (SELECT * FROM ${billed_readings})
SELECT building_id, month_start,
       (count(*) - count(c.energy))::INT AS added_days, (count(*) - count(r.energy))::INT AS removed_days,
       (count(*) FILTER (greatest(
           abs(r.electricity_kwh - c.electricity_kwh), abs(r.natural_gas_kwh - c.natural_gas_kwh),
           abs(r.renewable_kwh - c.renewable_kwh), abs(r.peak_demand_kw - c.peak_demand_kw),
           abs(r.occupancy_rate - c.occupancy_rate), abs(r.operating_hours - c.operating_hours)
       ) > 0.000001))::INT AS changed_days,
       sum(c.energy) AS closed_kwh, sum(r.energy) AS restated_kwh,
       sum(c.carbon_kg) AS closed_carbon_kg, sum(r.carbon_kg) AS restated_carbon_kg,
       max(c.total_cost) AS closed_cost, max(r.total_cost) AS restated_cost
FROM closed c FULL JOIN restated r USING (building_id, month_start, reading_date)
GROUP BY ALL
