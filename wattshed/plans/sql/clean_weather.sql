WITH by_day AS (
    SELECT * REPLACE (
        coalesce(temperature_f, avg(temperature_f) OVER (PARTITION BY city, dayofyear(weather_date))) AS temperature_f
    )
    FROM fact_weather
)
SELECT * REPLACE (coalesce(temperature_f, avg(temperature_f) OVER (PARTITION BY city)) AS temperature_f) FROM by_day
