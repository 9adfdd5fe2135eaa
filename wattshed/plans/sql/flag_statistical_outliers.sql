WITH centred AS (
    SELECT building_id, reading_date, electricity_kwh,
           median(electricity_kwh) OVER (PARTITION BY building_id) AS median_kwh
    FROM ${clean_energy_readings}
),
spread AS (SELECT *, median(abs(electricity_kwh - median_kwh)) OVER (PARTITION BY building_id) AS mad_kwh FROM centred),
scored AS (
    SELECT *, CASE WHEN electricity_kwh IS NULL THEN NULL
                   WHEN mad_kwh = 0 THEN 0
                   ELSE 0.6745e0 * (electricity_kwh - median_kwh) / mad_kwh END AS modified_zscore
    FROM spread
)
SELECT *, coalesce(abs(modified_zscore) > 3.5, false) AS is_statistical_outlier FROM scored
