-- Site readings with their year's factors and their carbon.
SELECT *, (electricity_kwh - renewable_kwh) * grid_factor + natural_gas_kwh * gas_factor AS carbon_kg
FROM ${site_readings} LEFT JOIN ${yearly_factors} ON factor_year = year(reading_date)
