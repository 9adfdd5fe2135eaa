WITH grid AS (SELECT * FROM dim_emission_factor WHERE energy_source = 'Grid Electricity'),
gas AS (SELECT * FROM dim_emission_factor WHERE energy_source = 'Natural Gas')
SELECT building_id, year(reading_date)::INT AS calendar_year, sum(carbon_kg) AS reported_carbon_kg,
       sum((electricity_kwh - renewable_kwh) * grid.emission_factor + natural_gas_kwh * gas.emission_factor)
           AS restated_carbon_kg,
       count(*) FILTER (greatest(grid.effective_date, gas.effective_date) > make_date(year(reading_date), 1, 1))
           AS revised_days
FROM ${carbon_readings} r
ASOF LEFT JOIN grid ON r.reading_date >= grid.effective_date
ASOF LEFT JOIN gas ON r.reading_date >= gas.effective_date
GROUP BY 1, 2
