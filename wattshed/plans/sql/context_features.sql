-- The features of a reading that do not depend on the target.
WITH register AS (
    SELECT building_id,
           [(kind = building_type)::INT FOR kind IN list_sort(list(DISTINCT building_type) OVER ())] AS type_indicators,
           [(place = city)::INT FOR place IN list_sort(list(DISTINCT city) OVER ())] AS city_indicators
    FROM dim_building
)
SELECT building_id, reading_date, occupancy_rate, operating_hours, floor_area_sqft, floors, year_built,
       occupancy_capacity, has_solar, temperature_f, humidity_pct, (isodow(reading_date) - 1)::INT AS weekday_no,
       month(reading_date)::INT AS month_of_year, (isodow(reading_date) >= 6)::INT AS is_weekend,
       round(sin(2 * pi() * month(reading_date) / 12), 12) AS month_sin,
       round(cos(2 * pi() * month(reading_date) / 12), 12) AS month_cos,
       type_indicators, city_indicators, if(year(reading_date) < 2024, 'train', 'test') AS data_split
FROM ${weather_readings} JOIN register USING (building_id)
