-- top_consumers_per_province: reference SQL (DuckDB dialect) over the tables registered as views.
WITH g AS (
  SELECT cups, tarifa, provincia, municipio,
         count(*) AS meses_con_datos,
         CASE WHEN isnan(sum(consumo_activo_total_wh) / 1000) OR isinf(sum(consumo_activo_total_wh) / 1000) THEN sum(consumo_activo_total_wh) / 1000 ELSE CAST(ROUND(CAST(CAST(sum(consumo_activo_total_wh) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_total_kwh,
         CASE WHEN isnan(avg(consumo_activo_total_wh)) OR isinf(avg(consumo_activo_total_wh)) THEN avg(consumo_activo_total_wh) ELSE CAST(ROUND(CAST(CAST(avg(consumo_activo_total_wh) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_medio_diario_wh
  FROM meter_readings
  GROUP BY cups, tarifa, provincia, municipio
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY provincia
           ORDER BY consumo_total_kwh DESC NULLS LAST, cups NULLS FIRST, tarifa NULLS FIRST,
                    provincia NULLS FIRST, municipio NULLS FIRST) AS r
  FROM g
)
SELECT cups, tarifa, provincia, municipio, meses_con_datos, consumo_total_kwh, consumo_medio_diario_wh
FROM ranked
WHERE r <= 3
