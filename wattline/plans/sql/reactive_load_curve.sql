-- reactive_load_curve: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT CASE WHEN isnan(avg(r1)) OR isinf(avg(r1)) THEN avg(r1) ELSE CAST(ROUND(CAST(CAST(avg(r1) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "01r",
       CASE WHEN isnan(avg(r2)) OR isinf(avg(r2)) THEN avg(r2) ELSE CAST(ROUND(CAST(CAST(avg(r2) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "02r",
       CASE WHEN isnan(avg(r3)) OR isinf(avg(r3)) THEN avg(r3) ELSE CAST(ROUND(CAST(CAST(avg(r3) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "03r",
       CASE WHEN isnan(avg(r4)) OR isinf(avg(r4)) THEN avg(r4) ELSE CAST(ROUND(CAST(CAST(avg(r4) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "04r",
       CASE WHEN isnan(avg(r5)) OR isinf(avg(r5)) THEN avg(r5) ELSE CAST(ROUND(CAST(CAST(avg(r5) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "05r",
       CASE WHEN isnan(avg(r6)) OR isinf(avg(r6)) THEN avg(r6) ELSE CAST(ROUND(CAST(CAST(avg(r6) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "06r",
       CASE WHEN isnan(avg(r7)) OR isinf(avg(r7)) THEN avg(r7) ELSE CAST(ROUND(CAST(CAST(avg(r7) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "07r",
       CASE WHEN isnan(avg(r8)) OR isinf(avg(r8)) THEN avg(r8) ELSE CAST(ROUND(CAST(CAST(avg(r8) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "08r",
       CASE WHEN isnan(avg(r9)) OR isinf(avg(r9)) THEN avg(r9) ELSE CAST(ROUND(CAST(CAST(avg(r9) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "09r",
       CASE WHEN isnan(avg(r10)) OR isinf(avg(r10)) THEN avg(r10) ELSE CAST(ROUND(CAST(CAST(avg(r10) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "10r",
       CASE WHEN isnan(avg(r11)) OR isinf(avg(r11)) THEN avg(r11) ELSE CAST(ROUND(CAST(CAST(avg(r11) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "11r",
       CASE WHEN isnan(avg(r12)) OR isinf(avg(r12)) THEN avg(r12) ELSE CAST(ROUND(CAST(CAST(avg(r12) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "12r",
       CASE WHEN isnan(avg(r13)) OR isinf(avg(r13)) THEN avg(r13) ELSE CAST(ROUND(CAST(CAST(avg(r13) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "13r",
       CASE WHEN isnan(avg(r14)) OR isinf(avg(r14)) THEN avg(r14) ELSE CAST(ROUND(CAST(CAST(avg(r14) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "14r",
       CASE WHEN isnan(avg(r15)) OR isinf(avg(r15)) THEN avg(r15) ELSE CAST(ROUND(CAST(CAST(avg(r15) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "15r",
       CASE WHEN isnan(avg(r16)) OR isinf(avg(r16)) THEN avg(r16) ELSE CAST(ROUND(CAST(CAST(avg(r16) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "16r",
       CASE WHEN isnan(avg(r17)) OR isinf(avg(r17)) THEN avg(r17) ELSE CAST(ROUND(CAST(CAST(avg(r17) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "17r",
       CASE WHEN isnan(avg(r18)) OR isinf(avg(r18)) THEN avg(r18) ELSE CAST(ROUND(CAST(CAST(avg(r18) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "18r",
       CASE WHEN isnan(avg(r19)) OR isinf(avg(r19)) THEN avg(r19) ELSE CAST(ROUND(CAST(CAST(avg(r19) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "19r",
       CASE WHEN isnan(avg(r20)) OR isinf(avg(r20)) THEN avg(r20) ELSE CAST(ROUND(CAST(CAST(avg(r20) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "20r",
       CASE WHEN isnan(avg(r21)) OR isinf(avg(r21)) THEN avg(r21) ELSE CAST(ROUND(CAST(CAST(avg(r21) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "21r",
       CASE WHEN isnan(avg(r22)) OR isinf(avg(r22)) THEN avg(r22) ELSE CAST(ROUND(CAST(CAST(avg(r22) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "22r",
       CASE WHEN isnan(avg(r23)) OR isinf(avg(r23)) THEN avg(r23) ELSE CAST(ROUND(CAST(CAST(avg(r23) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "23r",
       CASE WHEN isnan(avg(r24)) OR isinf(avg(r24)) THEN avg(r24) ELSE CAST(ROUND(CAST(CAST(avg(r24) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "24r"
FROM meter_readings
