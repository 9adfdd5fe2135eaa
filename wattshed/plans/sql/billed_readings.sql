-- Readings before 2024 with their carbon and their month's whole bill.
SELECT r.*, total_cost
FROM ${carbon_readings} r JOIN ${monthly_cost_table} USING (building_id, month_start)
WHERE year(reading_date) < 2024
