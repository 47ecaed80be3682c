-- municipality_consumption: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT provincia, municipio,
       count(*) AS num_registros,
       CASE WHEN isnan(sum(consumo_activo_total_wh) / 1000) OR isinf(sum(consumo_activo_total_wh) / 1000) THEN sum(consumo_activo_total_wh) / 1000 ELSE CAST(ROUND(CAST(CAST(sum(consumo_activo_total_wh) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_total_kwh,
       CASE WHEN isnan(avg(consumo_activo_total_wh)) OR isinf(avg(consumo_activo_total_wh)) THEN avg(consumo_activo_total_wh) ELSE CAST(ROUND(CAST(CAST(avg(consumo_activo_total_wh) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_medio_wh
FROM meter_readings
GROUP BY provincia, municipio
ORDER BY consumo_total_kwh DESC NULLS LAST, provincia NULLS FIRST, municipio NULLS FIRST
