WITH usage AS (
    SELECT building_type, year(reading_date)::INT AS calendar_year, quarter(reading_date)::INT AS quarter_of_year,
           count(*) AS readings, count(DISTINCT reading_date)::INT AS days,
           count(*) FILTER (is_statistical_outlier) AS outlier_days, sum(energy) AS energy,
           sum(electricity_kwh) AS electricity, sum(natural_gas_kwh) AS gas, sum(renewable_kwh) AS renewable,
           max(peak_demand_kw) AS peak, sum(carbon_kg) AS carbon,
           sum((electricity_kwh - renewable_kwh) * grid_factor) AS electricity_carbon_kg,
           sum(natural_gas_kwh * gas_factor) AS gas_carbon_kg, sum(renewable_kwh * grid_factor) AS avoided_carbon_kg
    FROM ${carbon_readings}
    GROUP BY 1, 2, 3
),
costs AS (
    SELECT building_type, year(month_start)::INT AS calendar_year, quarter(month_start)::INT AS quarter_of_year,
           sum(energy_cost) AS energy_cost, sum(demand_cost) AS demand_cost, sum(total_cost) AS total_cost
    FROM ${monthly_cost_table} JOIN dim_building USING (building_id)
    GROUP BY 1, 2, 3
),
areas AS (SELECT building_type, nullif(sum(floor_area_sqft), 0) AS area FROM dim_building GROUP BY 1)
SELECT building_type, calendar_year, quarter_of_year, readings, days AS days_with_readings, outlier_days,
       energy AS total_energy_kwh, electricity AS total_electricity_kwh, gas AS total_gas_kwh,
       renewable AS total_renewable_kwh, energy / days AS avg_daily_kwh, peak AS peak_demand_kw,
       energy / area AS energy_intensity, renewable / nullif(electricity, 0) AS renewable_share,
       carbon AS total_carbon_kg, electricity_carbon_kg, gas_carbon_kg, avoided_carbon_kg,
       carbon / area AS carbon_intensity, energy_cost, demand_cost, total_cost, total_cost / area AS cost_per_sqft
FROM usage JOIN costs USING (building_type, calendar_year, quarter_of_year) JOIN areas USING (building_type)
