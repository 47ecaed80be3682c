-- meter_consumption_change: reference SQL (DuckDB dialect) over the tables registered as views.
WITH monthly AS (
  SELECT cups, anyo, mes, sum(consumo_activo_total_wh) AS activo_wh
  FROM meter_readings
  WHERE cups IS NOT NULL AND anyo IS NOT NULL AND mes BETWEEN 1 AND 12
  GROUP BY cups, anyo, mes
), lagged AS (
  SELECT *, lag(activo_wh) OVER (PARTITION BY cups ORDER BY anyo, mes) AS previous_wh
  FROM monthly
)
SELECT cups, anyo, mes, activo_wh, previous_wh,
       CASE WHEN isnan((activo_wh - previous_wh) * 100 / NULLIF(previous_wh, 0)) OR isinf((activo_wh - previous_wh) * 100 / NULLIF(previous_wh, 0)) THEN (activo_wh - previous_wh) * 100 / NULLIF(previous_wh, 0) ELSE CAST(ROUND(CAST(CAST((activo_wh - previous_wh) * 100 / NULLIF(previous_wh, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS change_pct
FROM lagged
