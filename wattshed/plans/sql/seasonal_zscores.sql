SELECT building_id, reading_date, electricity_kwh,
       CASE WHEN count(DISTINCT electricity_kwh) OVER history > 1
            THEN (electricity_kwh - avg(electricity_kwh) OVER history) / stddev_samp(electricity_kwh) OVER history
       END AS annual_zscore,
       CASE WHEN count(DISTINCT electricity_kwh) OVER season > 1
            THEN (electricity_kwh - avg(electricity_kwh) OVER season) / stddev_samp(electricity_kwh) OVER season
       END AS elec_zscore
FROM ${curated_energy_load}
WINDOW history AS (PARTITION BY building_id), season AS (PARTITION BY building_id, month(reading_date))
