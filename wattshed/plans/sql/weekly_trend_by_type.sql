SELECT building_type, date_trunc('week', reading_date)::DATE AS week_start, isoyear(reading_date)::INT AS iso_year,
       week(reading_date)::INT AS iso_week, sum(energy) AS total_kwh,
       count(DISTINCT reading_date)::INT AS days_with_readings,
       sum(energy) / count(DISTINCT reading_date) AS avg_daily_kwh
FROM ${site_readings}
GROUP BY 1, 2, 3, 4
