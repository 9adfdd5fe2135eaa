-- Curated readings with their month, total energy and building.
SELECT *, date_trunc('month', reading_date)::DATE AS month_start, electricity_kwh + natural_gas_kwh AS energy
FROM ${curated_energy_load} JOIN dim_building USING (building_id)
