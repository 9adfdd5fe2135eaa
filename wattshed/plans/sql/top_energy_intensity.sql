SELECT row_number() OVER (ORDER BY avg_annual_eui DESC NULLS LAST, building_id)::INT AS place, *
FROM ${annual_intensities}
ORDER BY place
LIMIT 10
