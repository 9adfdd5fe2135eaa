WITH months AS (
    SELECT month_start, sum(energy) AS total_kwh, lag(sum(energy)) OVER (ORDER BY month_start) AS prior_month_kwh
    FROM ${site_readings}
    GROUP BY month_start
)
SELECT *, 100 * (total_kwh - prior_month_kwh) / nullif(prior_month_kwh, 0) AS mom_pct_change FROM months
