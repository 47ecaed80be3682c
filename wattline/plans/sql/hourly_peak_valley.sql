-- hourly_peak_valley: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT 'h' || lpad(substr(measure, 2), 2, '0') AS hora,
       CASE WHEN isnan(max(v)) OR isinf(max(v)) THEN max(v) ELSE CAST(ROUND(CAST(CAST(max(v) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS pico_wh,
       CASE WHEN isnan(min(v)) OR isinf(min(v)) THEN min(v) ELSE CAST(ROUND(CAST(CAST(min(v) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS valle_wh,
       CASE WHEN isnan(avg(v)) OR isinf(avg(v)) THEN avg(v) ELSE CAST(ROUND(CAST(CAST(avg(v) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS media_wh
FROM meter_readings UNPIVOT INCLUDE NULLS (v FOR measure IN (h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24))
GROUP BY hora
ORDER BY hora
