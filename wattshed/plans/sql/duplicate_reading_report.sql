SELECT building_id, reading_date, count(*) - 1 AS extra_rows, count(DISTINCT record_id) AS record_ids,
       min(record_id) AS kept_record_id,
       count(DISTINCT (electricity_kwh, natural_gas_kwh, renewable_kwh, peak_demand_kw, occupancy_rate,
                       operating_hours)) AS versions,
       min(electricity_kwh) AS min_electricity_kwh, max(electricity_kwh) AS max_electricity_kwh
FROM fact_energy
GROUP BY ALL
HAVING count(*) > 1
