-- inactive_meters: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT cups, tarifa, provincia, municipio, count(*) AS registros_sin_consumo
FROM meter_readings
WHERE consumo_activo_total_wh = 0
GROUP BY cups, tarifa, provincia, municipio
ORDER BY registros_sin_consumo DESC, cups NULLS FIRST, tarifa NULLS FIRST, provincia NULLS FIRST, municipio NULLS FIRST
LIMIT 10
