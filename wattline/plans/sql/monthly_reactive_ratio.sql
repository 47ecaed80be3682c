-- monthly_reactive_ratio: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT anyo, mes, tarifa,
       CASE WHEN isnan(avg(consumo_activo_total_wh)) OR isinf(avg(consumo_activo_total_wh)) THEN avg(consumo_activo_total_wh) ELSE CAST(ROUND(CAST(CAST(avg(consumo_activo_total_wh) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS activo_medio_wh,
       CASE WHEN isnan(avg(consumo_reactivo_total_varh)) OR isinf(avg(consumo_reactivo_total_varh)) THEN avg(consumo_reactivo_total_varh) ELSE CAST(ROUND(CAST(CAST(avg(consumo_reactivo_total_varh) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS reactivo_medio_varh,
       CASE WHEN isnan(avg(consumo_reactivo_total_varh) / NULLIF(avg(consumo_activo_total_wh), 0) * 100) OR isinf(avg(consumo_reactivo_total_varh) / NULLIF(avg(consumo_activo_total_wh), 0) * 100) THEN avg(consumo_reactivo_total_varh) / NULLIF(avg(consumo_activo_total_wh), 0) * 100 ELSE CAST(ROUND(CAST(CAST(avg(consumo_reactivo_total_varh) / NULLIF(avg(consumo_activo_total_wh), 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS ratio_reactivo_pct
FROM meter_readings
GROUP BY anyo, mes, tarifa
ORDER BY anyo NULLS FIRST, mes NULLS FIRST, tarifa NULLS FIRST
