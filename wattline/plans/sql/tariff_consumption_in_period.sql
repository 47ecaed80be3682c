-- tariff_consumption_in_period: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT tarifa,
       count(*) AS num_registros,
       CASE WHEN isnan(avg(consumo_activo_total_wh)) OR isinf(avg(consumo_activo_total_wh)) THEN avg(consumo_activo_total_wh) ELSE CAST(ROUND(CAST(CAST(avg(consumo_activo_total_wh) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_medio_wh,
       CASE WHEN isnan(sum(consumo_activo_total_wh) / 1000) OR isinf(sum(consumo_activo_total_wh) / 1000) THEN sum(consumo_activo_total_wh) / 1000 ELSE CAST(ROUND(CAST(CAST(sum(consumo_activo_total_wh) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_total_kwh
FROM meter_readings
WHERE anyo IS NOT NULL AND mes IS NOT NULL AND anyo * 100 + mes BETWEEN 202401 AND 202412
GROUP BY tarifa
ORDER BY consumo_total_kwh DESC NULLS LAST, tarifa NULLS FIRST
