WITH readings AS (
    SELECT r.*, flagged, electricity_price, gas_price, demand_charge, kind
    FROM ${carbon_readings} r
    JOIN ${threshold_flags} USING (building_id, reading_date)
    LEFT JOIN fact_energy_cost USING (building_id, month_start),
    unnest([building_type, '(all)']) k(kind)
),
billed AS (
    SELECT *, electricity_kwh * electricity_price + natural_gas_kwh * gas_price AS day_cost,
           if(row_number() OVER peak_first = 1, peak_demand_kw * demand_charge, 0) AS day_charge
    FROM readings
    WHERE reading_date BETWEEN DATE '2021-03-17' AND DATE '2024-09-14'
    WINDOW peak_first AS (PARTITION BY kind, building_id, month_start ORDER BY peak_demand_kw DESC, reading_date)
),
grains(grain, unit) AS (
    VALUES ('day', 'day'), ('week', 'week'), ('month', 'month'), ('quarter', 'quarter'), ('year', 'year'),
           ('total', 'century')
),
periods AS (
    SELECT kind, grain, greatest(date_trunc(unit, reading_date)::DATE, DATE '2021-03-17') AS period_start,
           least((date_trunc(unit, reading_date) + ('1 ' || unit)::INTERVAL)::DATE - 1, DATE '2024-09-14')
               AS period_end,
           sum(energy) AS kwh, sum(electricity_kwh) AS electricity, sum(carbon_kg) AS carbon,
           coalesce(sum(day_cost), 0) AS energy_cost, coalesce(sum(day_charge), 0) AS demand_cost,
           count(*) FILTER (flagged) AS anomaly_days, avg(flagged::INT) AS anomaly_rate
    FROM billed, grains
    GROUP BY ALL
),
days AS (SELECT kind, reading_date, sum(energy) AS kwh FROM readings GROUP BY ALL),
earlier AS (
    SELECT p.kind, grain, period_start, sum(d.kwh) FILTER (n = 12) AS year_back, sum(d.kwh) FILTER (n = 1) AS month_back
    FROM (SELECT *, unnest([1, 12]) AS n FROM periods) p
    JOIN days d ON d.kind = p.kind AND reading_date BETWEEN period_start - to_months(n) AND if(
        period_start < period_end AND period_end = last_day(period_end),
        last_day(period_end - to_months(n)), period_end - to_months(n)
    )
    GROUP BY ALL
),
areas AS (
    SELECT coalesce(building_type, '(all)') AS kind, nullif(sum(floor_area_sqft), 0) AS area
    FROM dim_building
    GROUP BY ROLLUP (building_type)
)
SELECT kind AS building_type, grain, period_start, period_end, kwh AS total_energy_kwh, kwh / area AS energy_intensity,
       kwh / nullif(year_back, 0) - 1 AS yoy_growth, kwh / nullif(month_back, 0) - 1 AS mom_growth,
       energy_cost, demand_cost, energy_cost + demand_cost AS total_cost, anomaly_days, anomaly_rate,
       0.1 * kwh AS saved_kwh, 0.1 * (energy_cost + demand_cost) AS saved_cost, 0.1 * carbon AS avoided_carbon_kg,
       0.05 * electricity * (SELECT grid_factor FROM ${yearly_factors} WHERE factor_year = 2024)
           AS renewable_avoided_carbon_kg
FROM periods JOIN areas USING (kind) LEFT JOIN earlier USING (kind, grain, period_start)
