-- incomplete_readings: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT anyo, mes, count(*) AS rows,
       count(*) FILTER (WHERE consumo_activo_total_wh IS NULL) AS null_active,
       count(*) FILTER (WHERE consumo_reactivo_total_varh IS NULL) AS null_reactive,
       count(*) FILTER (WHERE isnan(consumo_activo_total_wh)) AS nan_active
FROM meter_readings
GROUP BY anyo, mes
ORDER BY anyo NULLS FIRST, mes NULLS FIRST
