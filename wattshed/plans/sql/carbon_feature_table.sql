WITH history AS (
    SELECT building_id, reading_date, row_number() OVER series AS reading_no,
           lag(carbon_kg, 1) OVER series AS lag_1, lag(carbon_kg, 7) OVER series AS lag_7,
           lag(carbon_kg, 30) OVER series AS lag_30,
           if(count(carbon_kg) OVER week = 7, avg(carbon_kg) OVER week, NULL) AS rolling_mean_7,
           if(count(carbon_kg) OVER thirty = 30, avg(carbon_kg) OVER thirty, NULL) AS rolling_mean_30,
           carbon_kg
    FROM ${carbon_readings}
    WINDOW series AS (PARTITION BY building_id ORDER BY reading_date),
           week AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           thirty AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT building_id, reading_date, carbon_kg,
       c.* EXCLUDE (building_id, reading_date, type_indicators, city_indicators, data_split),
       lag_1, lag_7, lag_30, rolling_mean_7, rolling_mean_30, type_indicators, city_indicators, data_split
FROM history JOIN ${context_features} c USING (building_id, reading_date)
WHERE reading_no > 30
