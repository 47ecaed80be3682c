-- meter_monthly_consumption: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT cups, anyo, mes, count(*) AS readings, sum(consumo_activo_total_wh) AS activo_wh, sum(consumo_reactivo_total_varh) AS reactivo_varh
FROM meter_readings
GROUP BY cups, anyo, mes
