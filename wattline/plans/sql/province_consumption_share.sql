-- province_consumption_share: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT provincia, num_registros,
       CASE WHEN isnan(s / 1000) OR isinf(s / 1000) THEN s / 1000 ELSE CAST(ROUND(CAST(CAST(s / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_total_kwh,
       CASE WHEN isnan(num_registros * 100 / sum(num_registros) OVER ()) OR isinf(num_registros * 100 / sum(num_registros) OVER ()) THEN num_registros * 100 / sum(num_registros) OVER () ELSE CAST(ROUND(CAST(CAST(num_registros * 100 / sum(num_registros) OVER () AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS pct_registros,
       CASE WHEN isnan(s * 100 / NULLIF(sum(s) OVER (), 0)) OR isinf(s * 100 / NULLIF(sum(s) OVER (), 0)) THEN s * 100 / NULLIF(sum(s) OVER (), 0) ELSE CAST(ROUND(CAST(CAST(s * 100 / NULLIF(sum(s) OVER (), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS pct_consumo
FROM (SELECT provincia, count(*) AS num_registros, sum(consumo_activo_total_wh) AS s FROM meter_readings GROUP BY provincia) AS p
ORDER BY consumo_total_kwh DESC NULLS LAST, provincia NULLS FIRST
