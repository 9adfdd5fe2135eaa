WITH days AS (
    SELECT building_id, sum(is_statistical_outlier::INT)::BIGINT AS outlier_days, count(*) AS total_days,
           100 * avg(is_statistical_outlier::INT) AS outlier_pct
    FROM ${curated_energy_load}
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY outlier_days DESC NULLS LAST, building_id)::INT AS place, *
FROM days
WHERE outlier_days > 0
ORDER BY place
LIMIT 10
