WITH bands AS (
    SELECT greatest(ceil(occupancy_rate::DECIMAL(9, 6) * 5), 1)::INT AS band_no, count(*) AS readings,
           avg(electricity_kwh) AS avg_electricity_kwh
    FROM ${curated_energy_load}
    GROUP BY 1
)
SELECT *, avg_electricity_kwh / nullif(first_value(avg_electricity_kwh) OVER (ORDER BY band_no DESC), 0)
              AS share_of_top_band
FROM bands
