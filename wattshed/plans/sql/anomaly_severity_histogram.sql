WITH scores AS (SELECT elec_zscore AS z FROM ${threshold_flags} WHERE flagged),
span AS (
    SELECT min(z) - if(min(z) = max(z), 0.5, 0) AS low, max(z) + if(min(z) = max(z), 0.5, 0) AS high
    FROM scores
    HAVING count(*) > 0
),
bins AS (
    SELECT n::INT AS bin_no, low + (high - low) * (n - 1) / 20 AS lower_edge, low + (high - low) * n / 20 AS upper_edge
    FROM (SELECT *, unnest(range(1, 21)) AS n FROM span)
)
SELECT bin_no, lower_edge, upper_edge, count(z) AS anomaly_days
FROM bins LEFT JOIN scores ON z >= lower_edge AND (z < upper_edge OR bin_no = 20)
GROUP BY 1, 2, 3
