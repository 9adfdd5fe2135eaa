SELECT building_id, reading_date, column_name, raw_value, clean_value,
       CASE WHEN clean_value IS NULL THEN 'unfilled'
            WHEN weekday_filled IS NULL THEN 'building_median'
            WHEN corrected IS NULL THEN 'weekday_median'
            ELSE 'capped' END AS fix_rule
FROM ${repaired_cells}
WHERE corrected IS NULL OR corrected <> raw_value
