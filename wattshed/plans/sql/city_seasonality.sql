WITH months AS (
    SELECT city, month(reading_date)::INT AS month_of_year, avg(energy) AS avg_daily_kwh
    FROM ${site_readings}
    GROUP BY 1, 2
)
SELECT * FROM months
JOIN (SELECT city, max(avg_daily_kwh) - min(avg_daily_kwh) AS city_swing_kwh FROM months GROUP BY 1) USING (city)
