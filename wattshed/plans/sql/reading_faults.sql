-- The faults of the raw readings, as one row.
SELECT count(*) FILTER (electricity_kwh IS NULL) AS missing_electricity,
       count(*) FILTER (natural_gas_kwh IS NULL) AS missing_gas,
       count(*) FILTER (occupancy_rate IS NULL) AS missing_occupancy,
       count(*) - count(DISTINCT (building_id, reading_date)) AS duplicates,
       count(*) FILTER (electricity_kwh < 0) AS negative_electricity,
       count(*) FILTER (occupancy_rate > 1) AS occupancy_over_1,
       count(*) FILTER (year(reading_date) NOT BETWEEN 2020 AND 2024) AS date_out_of_range,
       count(*) FILTER (building_id NOT IN (SELECT building_id FROM dim_building)) AS orphan_building
FROM fact_energy
