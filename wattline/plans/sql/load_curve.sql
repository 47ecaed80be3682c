-- load_curve: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT CASE WHEN isnan(avg(h1)) OR isinf(avg(h1)) THEN avg(h1) ELSE CAST(ROUND(CAST(CAST(avg(h1) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "01h",
       CASE WHEN isnan(avg(h2)) OR isinf(avg(h2)) THEN avg(h2) ELSE CAST(ROUND(CAST(CAST(avg(h2) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "02h",
       CASE WHEN isnan(avg(h3)) OR isinf(avg(h3)) THEN avg(h3) ELSE CAST(ROUND(CAST(CAST(avg(h3) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "03h",
       CASE WHEN isnan(avg(h4)) OR isinf(avg(h4)) THEN avg(h4) ELSE CAST(ROUND(CAST(CAST(avg(h4) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "04h",
       CASE WHEN isnan(avg(h5)) OR isinf(avg(h5)) THEN avg(h5) ELSE CAST(ROUND(CAST(CAST(avg(h5) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "05h",
       CASE WHEN isnan(avg(h6)) OR isinf(avg(h6)) THEN avg(h6) ELSE CAST(ROUND(CAST(CAST(avg(h6) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "06h",
       CASE WHEN isnan(avg(h7)) OR isinf(avg(h7)) THEN avg(h7) ELSE CAST(ROUND(CAST(CAST(avg(h7) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "07h",
       CASE WHEN isnan(avg(h8)) OR isinf(avg(h8)) THEN avg(h8) ELSE CAST(ROUND(CAST(CAST(avg(h8) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "08h",
       CASE WHEN isnan(avg(h9)) OR isinf(avg(h9)) THEN avg(h9) ELSE CAST(ROUND(CAST(CAST(avg(h9) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "09h",
       CASE WHEN isnan(avg(h10)) OR isinf(avg(h10)) THEN avg(h10) ELSE CAST(ROUND(CAST(CAST(avg(h10) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "10h",
       CASE WHEN isnan(avg(h11)) OR isinf(avg(h11)) THEN avg(h11) ELSE CAST(ROUND(CAST(CAST(avg(h11) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "11h",
       CASE WHEN isnan(avg(h12)) OR isinf(avg(h12)) THEN avg(h12) ELSE CAST(ROUND(CAST(CAST(avg(h12) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "12h",
       CASE WHEN isnan(avg(h13)) OR isinf(avg(h13)) THEN avg(h13) ELSE CAST(ROUND(CAST(CAST(avg(h13) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "13h",
       CASE WHEN isnan(avg(h14)) OR isinf(avg(h14)) THEN avg(h14) ELSE CAST(ROUND(CAST(CAST(avg(h14) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "14h",
       CASE WHEN isnan(avg(h15)) OR isinf(avg(h15)) THEN avg(h15) ELSE CAST(ROUND(CAST(CAST(avg(h15) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "15h",
       CASE WHEN isnan(avg(h16)) OR isinf(avg(h16)) THEN avg(h16) ELSE CAST(ROUND(CAST(CAST(avg(h16) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "16h",
       CASE WHEN isnan(avg(h17)) OR isinf(avg(h17)) THEN avg(h17) ELSE CAST(ROUND(CAST(CAST(avg(h17) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "17h",
       CASE WHEN isnan(avg(h18)) OR isinf(avg(h18)) THEN avg(h18) ELSE CAST(ROUND(CAST(CAST(avg(h18) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "18h",
       CASE WHEN isnan(avg(h19)) OR isinf(avg(h19)) THEN avg(h19) ELSE CAST(ROUND(CAST(CAST(avg(h19) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "19h",
       CASE WHEN isnan(avg(h20)) OR isinf(avg(h20)) THEN avg(h20) ELSE CAST(ROUND(CAST(CAST(avg(h20) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "20h",
       CASE WHEN isnan(avg(h21)) OR isinf(avg(h21)) THEN avg(h21) ELSE CAST(ROUND(CAST(CAST(avg(h21) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "21h",
       CASE WHEN isnan(avg(h22)) OR isinf(avg(h22)) THEN avg(h22) ELSE CAST(ROUND(CAST(CAST(avg(h22) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "22h",
       CASE WHEN isnan(avg(h23)) OR isinf(avg(h23)) THEN avg(h23) ELSE CAST(ROUND(CAST(CAST(avg(h23) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "23h",
       CASE WHEN isnan(avg(h24)) OR isinf(avg(h24)) THEN avg(h24) ELSE CAST(ROUND(CAST(CAST(avg(h24) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS "24h"
FROM meter_readings
