-- reactive_hourly_peak_valley: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT 'r' || lpad(substr(measure, 2), 2, '0') AS hora,
       CASE WHEN isnan(max(v)) OR isinf(max(v)) THEN max(v) ELSE CAST(ROUND(CAST(CAST(max(v) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS pico_varh,
       CASE WHEN isnan(min(v)) OR isinf(min(v)) THEN min(v) ELSE CAST(ROUND(CAST(CAST(min(v) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS valle_varh,
       CASE WHEN isnan(avg(v)) OR isinf(avg(v)) THEN avg(v) ELSE CAST(ROUND(CAST(CAST(avg(v) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS media_varh
FROM meter_readings UNPIVOT INCLUDE NULLS (v FOR measure IN (r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11, r12, r13, r14, r15, r16, r17, r18, r19, r20, r21, r22, r23, r24))
GROUP BY hora
ORDER BY hora
