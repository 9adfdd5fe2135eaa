WITH months AS (
    SELECT month(reading_date)::INT AS month_of_year, monthname(reading_date) AS month_name,
           avg(peak_demand_kw) AS avg_peak_demand_kw
    FROM ${curated_energy_load}
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (ORDER BY avg_peak_demand_kw DESC, month_of_year) = 1 AS is_riskiest,
       row_number() OVER (ORDER BY avg_peak_demand_kw, month_of_year) = 1 AS is_safest
FROM months
