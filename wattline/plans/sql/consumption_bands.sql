-- consumption_bands: reference SQL (DuckDB dialect) over the tables registered as views.
-- The share is exact: round(1000 * n / total) is (2000 * n + total) div (2 * total).
SELECT tramo, num_registros,
       CAST(CAST((2000 * num_registros + sum(num_registros) OVER ()) // (2 * sum(num_registros) OVER ()) AS DECIMAL(25,0)) * 0.1 AS DECIMAL(26,1)) AS porcentaje
FROM (SELECT CASE WHEN consumo_activo_total_wh = 0 THEN '0. Sin consumo'
            WHEN consumo_activo_total_wh < 500 THEN '1. Bajo  (<500 Wh)'
            WHEN consumo_activo_total_wh < 2000 THEN '2. Medio (500-2000 Wh)'
            WHEN consumo_activo_total_wh < 5000 THEN '3. Alto  (2000-5000 Wh)'
            ELSE '4. Muy alto (>5000 Wh)' END AS tramo, count(*) AS num_registros
      FROM meter_readings
      GROUP BY ALL) AS counts
ORDER BY tramo
