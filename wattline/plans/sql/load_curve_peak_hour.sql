-- load_curve_peak_hour: reference SQL (DuckDB dialect) over the tables registered as views.
WITH means AS (
  SELECT avg(h1) AS m1,
         avg(h2) AS m2,
         avg(h3) AS m3,
         avg(h4) AS m4,
         avg(h5) AS m5,
         avg(h6) AS m6,
         avg(h7) AS m7,
         avg(h8) AS m8,
         avg(h9) AS m9,
         avg(h10) AS m10,
         avg(h11) AS m11,
         avg(h12) AS m12,
         avg(h13) AS m13,
         avg(h14) AS m14,
         avg(h15) AS m15,
         avg(h16) AS m16,
         avg(h17) AS m17,
         avg(h18) AS m18,
         avg(h19) AS m19,
         avg(h20) AS m20,
         avg(h21) AS m21,
         avg(h22) AS m22,
         avg(h23) AS m23,
         avg(h24) AS m24
  FROM meter_readings
), hours AS (
  SELECT 1 AS hour, m1 AS mean FROM means
  UNION ALL SELECT 2 AS hour, m2 AS mean FROM means
  UNION ALL SELECT 3 AS hour, m3 AS mean FROM means
  UNION ALL SELECT 4 AS hour, m4 AS mean FROM means
  UNION ALL SELECT 5 AS hour, m5 AS mean FROM means
  UNION ALL SELECT 6 AS hour, m6 AS mean FROM means
  UNION ALL SELECT 7 AS hour, m7 AS mean FROM means
  UNION ALL SELECT 8 AS hour, m8 AS mean FROM means
  UNION ALL SELECT 9 AS hour, m9 AS mean FROM means
  UNION ALL SELECT 10 AS hour, m10 AS mean FROM means
  UNION ALL SELECT 11 AS hour, m11 AS mean FROM means
  UNION ALL SELECT 12 AS hour, m12 AS mean FROM means
  UNION ALL SELECT 13 AS hour, m13 AS mean FROM means
  UNION ALL SELECT 14 AS hour, m14 AS mean FROM means
  UNION ALL SELECT 15 AS hour, m15 AS mean FROM means
  UNION ALL SELECT 16 AS hour, m16 AS mean FROM means
  UNION ALL SELECT 17 AS hour, m17 AS mean FROM means
  UNION ALL SELECT 18 AS hour, m18 AS mean FROM means
  UNION ALL SELECT 19 AS hour, m19 AS mean FROM means
  UNION ALL SELECT 20 AS hour, m20 AS mean FROM means
  UNION ALL SELECT 21 AS hour, m21 AS mean FROM means
  UNION ALL SELECT 22 AS hour, m22 AS mean FROM means
  UNION ALL SELECT 23 AS hour, m23 AS mean FROM means
  UNION ALL SELECT 24 AS hour, m24 AS mean FROM means
), valid AS (
  SELECT hour, mean FROM hours WHERE mean IS NOT NULL AND NOT isnan(mean)
)
SELECT (SELECT hour FROM valid ORDER BY mean DESC, hour LIMIT 1) AS peak_hour,
       CASE WHEN isnan((SELECT mean FROM valid ORDER BY mean DESC, hour LIMIT 1)) OR isinf((SELECT mean FROM valid ORDER BY mean DESC, hour LIMIT 1)) THEN (SELECT mean FROM valid ORDER BY mean DESC, hour LIMIT 1) ELSE CAST(ROUND(CAST(CAST((SELECT mean FROM valid ORDER BY mean DESC, hour LIMIT 1) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS peak_wh,
       (SELECT hour FROM valid ORDER BY mean ASC, hour LIMIT 1) AS valley_hour,
       CASE WHEN isnan((SELECT mean FROM valid ORDER BY mean ASC, hour LIMIT 1)) OR isinf((SELECT mean FROM valid ORDER BY mean ASC, hour LIMIT 1)) THEN (SELECT mean FROM valid ORDER BY mean ASC, hour LIMIT 1) ELSE CAST(ROUND(CAST(CAST((SELECT mean FROM valid ORDER BY mean ASC, hour LIMIT 1) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) END AS valley_wh
WHERE EXISTS (SELECT 1 FROM valid)
