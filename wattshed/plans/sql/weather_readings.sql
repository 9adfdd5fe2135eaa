-- Site readings with the day's weather.
SELECT r.*, w.temperature_f, w.humidity_pct
FROM ${site_readings} r LEFT JOIN ${clean_weather} w ON w.city = r.city AND w.weather_date = r.reading_date
