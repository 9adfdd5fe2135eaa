SELECT building_type, count(*) AS buildings, avg(avg_annual_eui) AS mean_eui, min(avg_annual_eui) AS min_eui,
       quantile_cont(avg_annual_eui, 0.25) AS q1_eui, quantile_cont(avg_annual_eui, 0.5) AS median_eui,
       quantile_cont(avg_annual_eui, 0.75) AS q3_eui, max(avg_annual_eui) AS max_eui,
       first(building_id ORDER BY avg_annual_eui, building_id) AS best_building_id,
       first(building_id ORDER BY avg_annual_eui DESC, building_id) AS worst_building_id
FROM ${annual_intensities}
GROUP BY building_type
