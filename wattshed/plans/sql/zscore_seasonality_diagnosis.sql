WITH scored AS (
    SELECT z.*, temperature_f FROM ${seasonal_zscores} z JOIN ${weather_readings} USING (building_id, reading_date)
)
SELECT month(reading_date)::INT AS month_of_year, count(annual_zscore) AS scored_rows,
       avg(annual_zscore) AS mean_annual_zscore,
       (SELECT nullif(corr(temperature_f, annual_zscore), 'NaN') FROM scored) AS annual_temperature_corr,
       (SELECT nullif(corr(temperature_f, elec_zscore), 'NaN') FROM scored) AS monthly_temperature_corr
FROM scored
GROUP BY 1
