SELECT m::INT AS month_of_year, count(flagged) AS readings, count(*) FILTER (flagged) AS anomaly_days,
       avg(abs(elec_zscore)) FILTER (flagged) AS mean_abs_zscore
FROM range(1, 13) months(m) LEFT JOIN ${threshold_flags} ON month(reading_date) = m
GROUP BY 1
