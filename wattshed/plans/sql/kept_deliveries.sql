-- The first delivery of every building-day.
SELECT * EXCLUDE (received_at)
FROM fact_energy
QUALIFY row_number() OVER (
    PARTITION BY building_id, reading_date
    ORDER BY record_id, electricity_kwh NULLS LAST, natural_gas_kwh NULLS LAST, renewable_kwh NULLS LAST,
             peak_demand_kw NULLS LAST, occupancy_rate NULLS LAST, operating_hours NULLS LAST
) = 1
