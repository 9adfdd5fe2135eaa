SELECT building_type,
       count(*) FILTER (isodow(reading_date) <= 5) AS weekday_readings,
       count(*) FILTER (isodow(reading_date) > 5) AS weekend_readings,
       avg(electricity_kwh) FILTER (isodow(reading_date) <= 5) AS weekday_avg_kwh,
       avg(electricity_kwh) FILTER (isodow(reading_date) > 5) AS weekend_avg_kwh
FROM ${site_readings}
GROUP BY 1
