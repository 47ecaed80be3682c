-- zero_consumption_rows: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT *
FROM meter_readings
WHERE consumo_activo_total_wh = 0
