-- Every fillable cell of the kept deliveries, with its value after each step of lenient cleaning.
WITH kept AS ${kept_deliveries},
cells AS (
    SELECT building_id, reading_date, 'electricity_kwh' AS column_name, electricity_kwh AS raw_value,
           CASE WHEN electricity_kwh >= 0 THEN electricity_kwh END AS corrected
    FROM kept
    UNION ALL
    SELECT building_id, reading_date, 'natural_gas_kwh', natural_gas_kwh, natural_gas_kwh FROM kept
    UNION ALL
    SELECT building_id, reading_date, 'occupancy_rate', occupancy_rate,
           CASE WHEN occupancy_rate > 1 THEN 1 ELSE occupancy_rate END
    FROM kept
),
by_weekday AS (
    SELECT *, coalesce(corrected, median(corrected) OVER (PARTITION BY building_id, column_name, isodow(reading_date)))
                  AS weekday_filled
    FROM cells
)
SELECT *, coalesce(weekday_filled, median(weekday_filled) OVER (PARTITION BY building_id, column_name)) AS clean_value
FROM by_weekday
