-- Seasonal z-scores with the flag of the threshold rule.
SELECT *, coalesce(abs(elec_zscore) > 3.5, false) AS flagged FROM ${seasonal_zscores}
