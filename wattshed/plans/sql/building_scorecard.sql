SELECT building_id, sum(energy) AS total_energy_kwh, rank() OVER (ORDER BY round(sum(energy), 3) DESC) AS energy_rank,
       sum(carbon_kg) AS total_carbon_kg, sum(energy) / nullif(max(floor_area_sqft), 0) AS energy_intensity,
       sum(carbon_kg) / nullif(max(floor_area_sqft), 0) AS carbon_intensity,
       sum(renewable_kwh) / nullif(sum(electricity_kwh), 0) AS renewable_share,
       sum(sum(renewable_kwh)) OVER () / nullif(sum(sum(electricity_kwh)) OVER (), 0) AS portfolio_renewable_share,
       sum(renewable_kwh * grid_factor) AS avoided_carbon_kg
FROM ${carbon_readings}
GROUP BY 1
