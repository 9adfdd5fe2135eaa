SELECT coalesce(city, '(all)') AS city, sum(energy) AS current_kwh, 0.1 * sum(energy) AS saved_kwh,
       0.9 * sum(energy) AS scenario_kwh, 0.1 * sum(total_cost) AS saved_cost,
       0.1 * sum(carbon_kg) AS avoided_carbon_kg,
       0.05 * sum(electricity_kwh) * (SELECT grid_factor FROM ${yearly_factors} WHERE factor_year = 2024)
           AS renewable_avoided_carbon_kg
FROM ${building_month_totals} t
GROUP BY ROLLUP (t.city)
