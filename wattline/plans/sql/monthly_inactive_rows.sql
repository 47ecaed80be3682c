-- monthly_inactive_rows: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT anyo, mes, count(*) AS registros_sin_consumo, count(DISTINCT cups) AS meters
FROM meter_readings
WHERE consumo_activo_total_wh = 0
GROUP BY anyo, mes
ORDER BY anyo NULLS FIRST, mes NULLS FIRST
