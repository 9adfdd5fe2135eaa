WITH years AS (
    SELECT building_id, city, year(reading_date) AS y, sum(electricity_kwh) AS electricity, sum(natural_gas_kwh) AS gas,
           sum(renewable_kwh) AS solar, sum(carbon_kg) AS carbon
    FROM ${carbon_readings}
    GROUP BY ALL
),
factors AS (SELECT * FROM ${yearly_factors} WHERE grid_factor IS NOT NULL AND gas_factor IS NOT NULL),
parts AS (
    SELECT coalesce(n.city, p.city) AS place, f.factor_year::INT AS calendar_year, p.carbon AS prior_carbon_kg,
           if(p.y IS NULL, n.carbon, NULL) AS joined_kg, if(n.y IS NULL, -p.carbon, NULL) AS left_kg,
           (n.electricity - p.electricity) * was.grid_factor AS electricity_effect_kg,
           (p.solar - n.solar) * was.grid_factor AS solar_effect_kg, (n.gas - p.gas) * was.gas_factor AS gas_effect_kg,
           if(p.y IS NULL, NULL, n.carbon - (n.electricity - n.solar) * was.grid_factor - n.gas * was.gas_factor)
               AS factor_effect_kg,
           n.carbon AS carbon_kg
    FROM years n
    FULL JOIN years p ON p.building_id = n.building_id AND p.y = n.y - 1
    JOIN factors f ON f.factor_year = coalesce(n.y, p.y + 1)
    JOIN factors was ON was.factor_year = f.factor_year - 1
)
SELECT coalesce(place, '(all)') AS city, calendar_year, sum(coalesce(COLUMNS('.*_kg'), 0))
FROM parts
GROUP BY GROUPING SETS ((place, calendar_year), (calendar_year))
