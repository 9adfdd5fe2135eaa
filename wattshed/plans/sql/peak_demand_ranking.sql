WITH peaks AS (SELECT building_id, max(peak_demand_kw) AS max_peak_demand_kw FROM ${curated_energy_load} GROUP BY 1)
SELECT *, rank() OVER (ORDER BY max_peak_demand_kw DESC)::INT AS demand_rank
FROM peaks
ORDER BY demand_rank, building_id
LIMIT 10
