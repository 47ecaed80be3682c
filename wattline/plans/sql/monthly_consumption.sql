-- monthly_consumption: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT anyo, mes,
       count(*) AS num_contadores,
       CASE WHEN isnan(avg(consumo_activo_total_wh)) OR isinf(avg(consumo_activo_total_wh)) THEN avg(consumo_activo_total_wh) ELSE CAST(ROUND(CAST(CAST(avg(consumo_activo_total_wh) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_activo_medio_wh,
       CASE WHEN isnan(sum(consumo_activo_total_wh) / 1000) OR isinf(sum(consumo_activo_total_wh) / 1000) THEN sum(consumo_activo_total_wh) / 1000 ELSE CAST(ROUND(CAST(CAST(sum(consumo_activo_total_wh) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_activo_total_kwh
FROM meter_readings
GROUP BY anyo, mes
ORDER BY anyo NULLS FIRST, mes NULLS FIRST
