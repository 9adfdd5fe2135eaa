-- The square's coefficient is the slope between what temperature leaves unexplained of energy and of its own square.
WITH points AS (
    SELECT unnest([building_type, '(all)']) AS building_type, temperature_f AS x, energy AS y
    FROM ${weather_readings}
    WHERE temperature_f IS NOT NULL
),
residuals AS (
    SELECT *, x * x - x * regr_slope(x * x, x) OVER (PARTITION BY building_type) AS square_rest FROM points
),
bent AS (SELECT *, regr_slope(y, square_rest) OVER (PARTITION BY building_type) AS a FROM residuals),
curves AS (
    SELECT building_type, corr(y, x) AS correlation, max(a) AS coef_2, regr_slope(y - a * x * x, x) AS coef_1,
           regr_intercept(y - a * x * x, x) AS coef_0, min(x) AS low, max(x) AS high
    FROM bent
    GROUP BY 1
    HAVING count(DISTINCT x) >= 3 AND min(y) < max(y)
),
grid AS (SELECT *, low + (high - low) * unnest(range(200)) / 199 AS x FROM curves),
lowest AS (
    SELECT building_type, correlation, coef_2, coef_1, coef_0,
           first(x ORDER BY coef_2 * x * x + coef_1 * x, x) AS min_load_temperature_f
    FROM grid
    GROUP BY ALL
)
SELECT * FROM (SELECT building_type, count(*) AS readings FROM points GROUP BY 1) LEFT JOIN lowest USING (building_type)
