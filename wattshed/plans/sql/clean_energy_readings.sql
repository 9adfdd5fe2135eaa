WITH repaired AS (
    SELECT building_id, reading_date,
           max(clean_value) FILTER (column_name = 'electricity_kwh') AS electricity_kwh,
           max(clean_value) FILTER (column_name = 'natural_gas_kwh') AS natural_gas_kwh,
           max(clean_value) FILTER (column_name = 'occupancy_rate') AS occupancy_rate
    FROM ${repaired_cells}
    GROUP BY ALL
)
SELECT record_id, building_id, reading_date, r.electricity_kwh, r.natural_gas_kwh, renewable_kwh, peak_demand_kw,
       r.occupancy_rate, operating_hours
FROM ${kept_deliveries} JOIN repaired r USING (building_id, reading_date)
