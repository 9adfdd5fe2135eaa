WITH days AS (
    SELECT city, date_trunc('month', reading_date)::DATE AS month_start, building_id, reading_date, elec_zscore,
           round(abs(elec_zscore), 6) AS severity, electricity_price,
           d.electricity_kwh - avg(d.electricity_kwh) OVER season AS excess_kwh,
           temperature_f - avg(temperature_f) OVER season AS temperature_gap_f,
           occupancy_rate - avg(occupancy_rate) OVER season AS occupancy_gap
    FROM ${daily_analysis_table} d JOIN ${seasonal_zscores} USING (building_id, reading_date)
    WINDOW season AS (PARTITION BY building_id, month(reading_date))
),
cases AS (
    SELECT * FROM days WHERE severity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY building_id, month_start ORDER BY severity DESC, reading_date) = 1
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY city, month_start ORDER BY severity DESC, building_id) AS place FROM cases
)
SELECT city, month_start, place::INT AS place, building_id, reading_date, elec_zscore, excess_kwh,
       excess_kwh * electricity_price AS excess_cost, temperature_gap_f, occupancy_gap,
       count(*) FILTER (place > 5 AND severity > 3.5) OVER (PARTITION BY city, month_start) AS severe_cases_left
FROM placed
QUALIFY placed.place <= 5
