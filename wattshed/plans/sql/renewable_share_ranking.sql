WITH shares AS (
    SELECT building_id, building_name, if(has_solar, 'Has solar', 'No solar') AS solar_status,
           sum(renewable_kwh) AS total_renewable_kwh, sum(electricity_kwh) AS total_electricity_kwh,
           100 * sum(renewable_kwh) / nullif(sum(electricity_kwh), 0) AS renewable_pct
    FROM ${site_readings}
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY renewable_pct DESC NULLS LAST, building_id)::INT AS place, *
FROM shares
ORDER BY place
LIMIT 15
