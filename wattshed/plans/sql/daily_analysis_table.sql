SELECT building_id, reading_date, electricity_kwh, natural_gas_kwh, renewable_kwh, peak_demand_kw, occupancy_rate,
       operating_hours, is_statistical_outlier, building_name, building_type, r.city, floor_area_sqft, floors,
       year_built, occupancy_capacity, has_solar, temperature_f, humidity_pct, electricity_price, gas_price,
       electricity_kwh - renewable_kwh AS grid_electricity_kwh, carbon_kg,
       electricity_kwh * electricity_price + natural_gas_kwh * gas_price AS daily_energy_cost,
       energy AS total_kwh, energy / nullif(floor_area_sqft, 0) AS energy_use_intensity
FROM ${carbon_readings} r
LEFT JOIN fact_energy_cost USING (building_id, month_start)
LEFT JOIN ${clean_weather} w ON w.city = r.city AND w.weather_date = r.reading_date
