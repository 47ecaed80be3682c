-- meter_activity: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT cups, tarifa, provincia, municipio, count(*) AS rows,
       count(*) FILTER (WHERE consumo_activo_total_wh = 0) AS zero_rows,
       count(*) FILTER (WHERE consumo_activo_total_wh IS NULL) AS null_rows,
       CASE WHEN isnan(sum(consumo_activo_total_wh) / 1000) OR isinf(sum(consumo_activo_total_wh) / 1000) THEN sum(consumo_activo_total_wh) / 1000 ELSE CAST(ROUND(CAST(CAST(sum(consumo_activo_total_wh) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_total_kwh
FROM meter_readings
GROUP BY cups, tarifa, provincia, municipio
