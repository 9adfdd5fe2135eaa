WITH buildings AS (
    SELECT building_id, building_type, count(*) FILTER (flagged) AS anomaly_days, count(*) AS days
    FROM ${threshold_flags} JOIN dim_building USING (building_id)
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY anomaly_days DESC, building_id)::INT AS place, building_id, building_type,
       anomaly_days, anomaly_days / days AS anomaly_rate, (sum(anomaly_days) OVER ())::BIGINT AS portfolio_anomaly_days,
       sum(anomaly_days) OVER () / sum(days) OVER () AS portfolio_anomaly_rate
FROM buildings
ORDER BY place
LIMIT 10
