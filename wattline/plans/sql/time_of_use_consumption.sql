-- time_of_use_consumption: reference SQL (DuckDB dialect) over the tables registered as views.
WITH s AS (
  SELECT tarifa,
         sum(h11) + sum(h12) + sum(h13) + sum(h14) + sum(h19) + sum(h20) + sum(h21) + sum(h22) AS p1,
         sum(h9) + sum(h10) + sum(h15) + sum(h16) + sum(h17) + sum(h18) + sum(h23) + sum(h24) AS p2,
         sum(h1) + sum(h2) + sum(h3) + sum(h4) + sum(h5) + sum(h6) + sum(h7) + sum(h8) AS p3
  FROM meter_readings
  GROUP BY tarifa
), p AS (
  SELECT tarifa, 'P1 punta' AS periodo_horario, 8 AS horas, p1 AS wh, p1 + p2 + p3 AS day_wh FROM s
  UNION ALL SELECT tarifa, 'P2 llano', 8, p2, p1 + p2 + p3 FROM s
  UNION ALL SELECT tarifa, 'P3 valle', 8, p3, p1 + p2 + p3 FROM s
)
SELECT tarifa, periodo_horario, horas,
       CASE WHEN isnan(wh / 1000) OR isinf(wh / 1000) THEN wh / 1000 ELSE CAST(ROUND(CAST(CAST(wh / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS consumo_kwh,
       CASE WHEN isnan(wh * 100 / NULLIF(day_wh, 0)) OR isinf(wh * 100 / NULLIF(day_wh, 0)) THEN wh * 100 / NULLIF(day_wh, 0) ELSE CAST(ROUND(CAST(CAST(wh * 100 / NULLIF(day_wh, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS pct_consumo
FROM p
ORDER BY tarifa NULLS FIRST, periodo_horario
