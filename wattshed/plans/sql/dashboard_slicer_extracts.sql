WITH sliced AS (
    SELECT *
    FROM (
        SELECT r.*, total_cost / count(*) OVER (PARTITION BY building_id, month_start) AS cost_share
        FROM ${carbon_readings} r JOIN ${monthly_cost_table} USING (building_id, month_start)
    ),
    unnest([year(reading_date)::VARCHAR, '(all)']) y(year_slicer), unnest([city, '(all)']) c(city_slicer)
),
charts AS (
    SELECT year_slicer, city_slicer, 'energy_trend' AS visual, strftime(month_start, '%Y-%m') AS item,
           sum(energy) AS amount
    FROM sliced GROUP BY ALL
    UNION ALL
    SELECT year_slicer, city_slicer, 'carbon_trend', strftime(month_start, '%Y-%m'), sum(carbon_kg)
    FROM sliced GROUP BY ALL
    UNION ALL
    SELECT year_slicer, city_slicer, 'energy_by_type', building_type, sum(energy) FROM sliced GROUP BY ALL
    UNION ALL
    SELECT year_slicer, city_slicer, 'carbon_by_source', 'Electricity',
           sum((electricity_kwh - renewable_kwh) * grid_factor)
    FROM sliced GROUP BY ALL
    UNION ALL
    SELECT year_slicer, city_slicer, 'carbon_by_source', 'Natural Gas', sum(natural_gas_kwh * gas_factor)
    FROM sliced GROUP BY ALL
),
buildings AS (
    SELECT year_slicer, city_slicer, building_id AS item, sum(energy) AS top_energy, sum(cost_share) AS top_cost,
           max(peak_demand_kw) AS top_peak, sum(renewable_kwh) / nullif(sum(electricity_kwh), 0) AS top_renewable
    FROM sliced
    GROUP BY ALL
)
SELECT *, NULL::INT AS place FROM charts
UNION ALL
SELECT year_slicer, city_slicer, visual, item, amount,
       (row_number() OVER (PARTITION BY year_slicer, city_slicer, visual ORDER BY round(amount, 6) DESC, item))::INT
           AS place
FROM buildings UNPIVOT (amount FOR visual IN (top_energy, top_cost, top_peak, top_renewable))
QUALIFY place <= 10
