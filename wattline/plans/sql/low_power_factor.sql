-- low_power_factor: reference SQL (DuckDB dialect) over the tables registered as views.
WITH f AS (
  SELECT anyo, mes, tarifa,
         CASE WHEN consumo_activo_total_wh > 0 AND NOT isnan(consumo_activo_total_wh) AND consumo_reactivo_total_varh IS NOT NULL AND NOT isnan(consumo_reactivo_total_varh)
              THEN consumo_activo_total_wh / sqrt(consumo_activo_total_wh * consumo_activo_total_wh + consumo_reactivo_total_varh * consumo_reactivo_total_varh) END AS pf
  FROM meter_readings
)
SELECT anyo, mes, tarifa,
       count(*) AS num_registros,
       count(pf) AS con_factor,
       count(*) FILTER (WHERE pf < 0.95) AS bajo_factor,
       CASE WHEN isnan(count(*) FILTER (WHERE pf < 0.95) * 100 / NULLIF(count(pf), 0)) OR isinf(count(*) FILTER (WHERE pf < 0.95) * 100 / NULLIF(count(pf), 0)) THEN count(*) FILTER (WHERE pf < 0.95) * 100 / NULLIF(count(pf), 0) ELSE CAST(ROUND(CAST(CAST(count(*) FILTER (WHERE pf < 0.95) * 100 / NULLIF(count(pf), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS pct_bajo,
       CASE WHEN isnan(avg(pf)) OR isinf(avg(pf)) THEN avg(pf) ELSE CAST(ROUND(CAST(CAST(avg(pf) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) END AS factor_medio
FROM f
GROUP BY anyo, mes, tarifa
ORDER BY anyo NULLS FIRST, mes NULLS FIRST, tarifa NULLS FIRST
