WITH entries AS (
    SELECT building_id, month_start, energy, peak_demand_kw FROM ${site_readings}
    UNION ALL BY NAME
    SELECT *, date_trunc('month', maintenance_date)::DATE AS month_start
    FROM fact_maintenance SEMI JOIN dim_building USING (building_id)
)
SELECT building_id, month_start, count(energy) AS readings, sum(energy) AS total_kwh,
       max(peak_demand_kw) AS peak_demand_kw, count(maintenance_id) AS tickets,
       count(*) FILTER (issue_type = 'Emergency') AS emergency_tickets, sum(downtime_hours) AS downtime_hours,
       sum(maintenance_cost) AS maintenance_cost
FROM entries
GROUP BY 1, 2
