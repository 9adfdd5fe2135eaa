WITH totals AS (
    SELECT sum(energy) AS energy, sum(total_cost) AS total_cost, sum(carbon_kg) AS carbon_kg,
           sum(electricity_kwh) * (SELECT grid_factor FROM ${yearly_factors} WHERE factor_year = 2024) AS grid_carbon
    FROM ${building_month_totals}
),
reductions AS (SELECT *, unnest(range(31))::INT AS reduction_pct FROM totals),
grid AS (SELECT *, unnest(range(21))::INT AS renewable_increase_pct FROM reductions)
SELECT reduction_pct, renewable_increase_pct, energy * reduction_pct / 100 AS saved_kwh,
       total_cost * reduction_pct / 100 AS saved_cost, carbon_kg * reduction_pct / 100 AS avoided_carbon_kg,
       grid_carbon * renewable_increase_pct / 100 AS renewable_avoided_carbon_kg
FROM grid
