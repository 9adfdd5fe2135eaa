WITH matches AS (
    SELECT f.building_id, reading_date, electricity_kwh, elec_zscore, count(maintenance_id) AS tickets,
           count(maintenance_id) > 0 AS has_maintenance, count(*) FILTER (issue_type = 'Emergency') > 0 AS has_emergency
    FROM ${threshold_flags} f
    LEFT JOIN fact_maintenance m
        ON m.building_id = f.building_id AND maintenance_date BETWEEN reading_date AND reading_date + 7
    WHERE flagged
    GROUP BY 1, 2, 3, 4
)
SELECT *, avg(has_maintenance::INT) OVER () AS maintenance_rate, avg(has_emergency::INT) OVER () AS emergency_rate
FROM matches
