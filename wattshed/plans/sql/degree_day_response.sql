WITH days AS (
    SELECT *, greatest(65 - temperature_f, 0) AS hdd, greatest(temperature_f - 65, 0) AS cdd
    FROM ${weather_readings}
    WHERE temperature_f IS NOT NULL
)
SELECT building_id, count(*) AS readings, sum(hdd) AS heating_degree_days, sum(cdd) AS cooling_degree_days,
       CASE WHEN count(DISTINCT hdd) = 1 THEN NULL WHEN count(DISTINCT natural_gas_kwh) = 1 THEN 0
            ELSE regr_slope(natural_gas_kwh, hdd) END AS gas_kwh_per_hdd,
       CASE WHEN count(DISTINCT cdd) = 1 THEN NULL WHEN count(DISTINCT electricity_kwh) = 1 THEN 0
            ELSE regr_slope(electricity_kwh, cdd) END AS electricity_kwh_per_cdd
FROM days
GROUP BY 1
