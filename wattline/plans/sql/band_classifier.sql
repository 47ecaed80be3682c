-- band_classifier: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT cups, periodo, consumo_activo_total_wh,
       CASE WHEN consumo_activo_total_wh = 0 THEN '0. Sin consumo'
            WHEN consumo_activo_total_wh < 500 THEN '1. Bajo  (<500 Wh)'
            WHEN consumo_activo_total_wh < 2000 THEN '2. Medio (500-2000 Wh)'
            WHEN consumo_activo_total_wh < 5000 THEN '3. Alto  (2000-5000 Wh)'
            ELSE '4. Muy alto (>5000 Wh)' END AS tramo
FROM meter_readings
