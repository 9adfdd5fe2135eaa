SELECT *
FROM (SELECT city, lower(strftime(reading_date, '%b')) AS month_name, energy FROM ${site_readings})
PIVOT (avg(energy) FOR month_name IN (
    'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'
))
