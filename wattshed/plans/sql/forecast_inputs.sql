WITH readings AS ${site_readings},
city_days AS (
    SELECT city, dayofyear(weather_date) AS day_no, avg(temperature_f) AS temperature, avg(humidity_pct) AS humidity
    FROM ${clean_weather}
    GROUP BY 1, 2
),
cities AS (SELECT city, avg(temperature) AS temperature, avg(humidity) AS humidity FROM city_days GROUP BY 1),
habits AS (
    SELECT building_id, isodow(reading_date) AS weekday_no, month(reading_date) AS month_no,
           avg(occupancy_rate) AS occupancy, avg(operating_hours) AS open_hours
    FROM readings
    GROUP BY 1, 2, 3
),
horizon AS (
    SELECT *, DATE '2025-01-01' + unnest(range(90))::INT AS forecast_date
    FROM (SELECT building_id, city, avg(occupancy_rate) AS occupancy, avg(operating_hours) AS open_hours
          FROM readings GROUP BY 1, 2)
)
SELECT b.building_id, forecast_date, coalesce(d.temperature, c.temperature) AS temperature_f,
       coalesce(d.humidity, c.humidity) AS humidity_pct, coalesce(h.occupancy, b.occupancy) AS occupancy_rate,
       coalesce(h.open_hours, b.open_hours) AS operating_hours, h.building_id IS NULL AS used_fallback
FROM horizon b
LEFT JOIN cities c ON c.city = b.city
LEFT JOIN city_days d ON d.city = b.city AND d.day_no = dayofyear(forecast_date)
LEFT JOIN habits h
    ON h.building_id = b.building_id AND weekday_no = isodow(forecast_date) AND month_no = month(forecast_date)
