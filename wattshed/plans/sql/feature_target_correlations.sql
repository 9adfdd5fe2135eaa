WITH candidates AS (
    SELECT COLUMNS(*)::DOUBLE
    FROM (
        SELECT f.* EXCLUDE (building_id, reading_date, has_solar, type_indicators, city_indicators, data_split),
               natural_gas_kwh, renewable_kwh, peak_demand_kw, electricity_price, gas_price
        FROM ${demand_feature_table} f JOIN ${daily_analysis_table} USING (building_id, reading_date)
    )
),
measured AS (
    SELECT feature_name, corr(x, electricity_kwh) AS correlation, count(*) AS pair_count
    FROM (UNPIVOT candidates ON COLUMNS(* EXCLUDE (electricity_kwh)) INTO NAME feature_name VALUE x)
    GROUP BY 1
    HAVING count(DISTINCT x) > 1 AND count(DISTINCT electricity_kwh) > 1
)
SELECT row_number() OVER (ORDER BY abs(correlation) DESC, feature_name)::INT AS place, *
FROM measured
ORDER BY place
LIMIT 15
