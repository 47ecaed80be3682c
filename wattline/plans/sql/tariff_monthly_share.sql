-- tariff_monthly_share: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT anyo, mes, tarifa, num_registros,
       CASE WHEN isnan(num_registros * 100 / sum(num_registros) OVER (PARTITION BY anyo, mes)) OR isinf(num_registros * 100 / sum(num_registros) OVER (PARTITION BY anyo, mes)) THEN num_registros * 100 / sum(num_registros) OVER (PARTITION BY anyo, mes) ELSE CAST(ROUND(CAST(CAST(num_registros * 100 / sum(num_registros) OVER (PARTITION BY anyo, mes) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS pct_registros,
       CASE WHEN isnan(s * 100 / NULLIF(sum(s) OVER (PARTITION BY anyo, mes), 0)) OR isinf(s * 100 / NULLIF(sum(s) OVER (PARTITION BY anyo, mes), 0)) THEN s * 100 / NULLIF(sum(s) OVER (PARTITION BY anyo, mes), 0) ELSE CAST(ROUND(CAST(CAST(s * 100 / NULLIF(sum(s) OVER (PARTITION BY anyo, mes), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS pct_consumo
FROM (SELECT anyo, mes, tarifa, count(*) AS num_registros, sum(consumo_activo_total_wh) AS s FROM meter_readings GROUP BY anyo, mes, tarifa) AS t
ORDER BY anyo NULLS FIRST, mes NULLS FIRST, tarifa NULLS FIRST
