WITH bills AS (
    SELECT city, building_id, month_start, count(*) AS readings,
           sum(electricity_kwh * electricity_price + natural_gas_kwh * gas_price) AS energy_cost,
           max(peak_demand_kw) * max(demand_charge) AS demand_cost
    FROM ${site_readings} LEFT JOIN fact_energy_cost USING (building_id, month_start)
    WHERE reading_date BETWEEN DATE '2020-03-15' AND DATE '2024-09-14'
    GROUP BY 1, 2, 3
),
areas AS (SELECT city, nullif(sum(floor_area_sqft), 0) AS area FROM dim_building GROUP BY 1)
SELECT city, sum(readings)::BIGINT AS readings, sum(energy_cost) AS energy_cost, sum(demand_cost) AS demand_cost,
       sum(energy_cost + demand_cost) AS total_cost, sum(energy_cost + demand_cost) / max(area) AS cost_per_sqft
FROM bills JOIN areas USING (city)
GROUP BY 1
