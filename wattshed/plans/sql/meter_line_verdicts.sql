-- What the meter file ingest returns, apart from the wording of its reasons.
WITH unquoted AS (
    SELECT line_id,
           [CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN f[2:-2] ELSE f END
            FOR f IN string_split(line_text, ',')] AS fields
    FROM meter_file_lines
    WHERE line_no <> 1 AND line_text <> ''
),
judged AS (
    SELECT *, coalesce(
        len(fields) = 9
        AND regexp_full_match(fields[1], '[0-9]{1,18}')
        AND regexp_full_match(fields[2], '[A-Za-z0-9]{1,10}')
        AND regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(fields[3] AS DATE) >= DATE '0001-01-01'
        AND list_bool_and([f = '' OR regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') FOR f IN fields[4:9]]),
        false) AS accepted
    FROM unquoted
),
valued AS (SELECT line_id, accepted, CASE WHEN accepted THEN fields END AS v FROM judged)
SELECT line_id, accepted, v[1]::BIGINT AS record_id, v[2] AS building_id, v[3]::DATE AS reading_date,
       nullif(v[4], '')::DOUBLE AS electricity_kwh, nullif(v[5], '')::DOUBLE AS natural_gas_kwh,
       nullif(v[6], '')::DOUBLE AS renewable_kwh, nullif(v[7], '')::DOUBLE AS peak_demand_kw,
       nullif(v[8], '')::DOUBLE AS occupancy_rate, nullif(v[9], '')::DOUBLE AS operating_hours
FROM valued
