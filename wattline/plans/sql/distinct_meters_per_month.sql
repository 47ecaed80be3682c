-- distinct_meters_per_month: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT anyo, mes, count(*) AS rows, count(DISTINCT cups) AS meters
FROM meter_readings
GROUP BY anyo, mes
ORDER BY anyo NULLS FIRST, mes NULLS FIRST
