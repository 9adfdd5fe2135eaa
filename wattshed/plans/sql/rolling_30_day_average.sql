SELECT building_id, reading_date, electricity_kwh,
       avg(electricity_kwh) OVER (PARTITION BY building_id ORDER BY reading_date ROWS 29 PRECEDING) AS rolling_avg_kwh
FROM ${curated_energy_load}
