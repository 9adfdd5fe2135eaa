WITH days AS (SELECT DATE '2020-01-01' + n::INT AS d FROM range(1917) t(n)),
totals AS (SELECT reading_date, count(*) AS buildings, sum(energy) AS total_kwh FROM ${site_readings} GROUP BY 1)
SELECT d AS calendar_date, year(d)::INT AS calendar_year, quarter(d)::INT AS quarter_of_year,
       month(d)::INT AS month_of_year, monthname(d) AS month_name, day(d)::INT AS day_of_month,
       dayofweek(d)::INT AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
       week(d)::INT AS week_of_year, coalesce(buildings, 0) AS buildings, total_kwh
FROM days LEFT JOIN totals ON reading_date = d
