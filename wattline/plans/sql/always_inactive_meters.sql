-- always_inactive_meters: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT cups, count(*) AS readings, count(DISTINCT periodo) AS months
FROM meter_readings
WHERE cups IS NOT NULL
GROUP BY cups
HAVING bool_and(coalesce(consumo_activo_total_wh = 0, false))
