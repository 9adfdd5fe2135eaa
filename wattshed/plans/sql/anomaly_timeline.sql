SELECT reading_date, count(*) AS readings, sum(electricity_kwh) AS electricity_kwh,
       count(*) FILTER (flagged) AS anomaly_days, avg(flagged::INT) AS anomaly_rate,
       sum(electricity_kwh) FILTER (flagged) AS anomaly_kwh, max(abs(elec_zscore)) FILTER (flagged) AS max_abs_zscore
FROM ${threshold_flags}
GROUP BY 1
