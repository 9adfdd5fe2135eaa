SELECT building_type, sum(carbon_kg) / 1000 AS carbon_tonnes,
       100 * sum(carbon_kg) / nullif(sum(sum(carbon_kg)) OVER (), 0) AS carbon_share_pct,
       100 * sum(energy) / nullif(sum(sum(energy)) OVER (), 0) AS energy_share_pct,
       sum(carbon_kg) / nullif(sum(energy), 0) AS carbon_kg_per_kwh
FROM ${carbon_readings}
GROUP BY 1
