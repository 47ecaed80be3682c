-- meter_month_gaps: reference SQL (DuckDB dialect) over the tables registered as views.
WITH months AS (
  SELECT DISTINCT cups, anyo * 12 + mes - 1 AS m
  FROM meter_readings
  WHERE cups IS NOT NULL AND anyo IS NOT NULL AND mes BETWEEN 1 AND 12
), per_meter AS (
  SELECT cups, min(m) AS first_m, max(m) AS last_m, count(*) AS months_with_data
  FROM months
  GROUP BY cups
)
SELECT cups,
       CAST(floor(first_m / 12) * 100 + (first_m % 12 + 12) % 12 + 1 AS INTEGER) AS first_month,
       CAST(floor(last_m / 12) * 100 + (last_m % 12 + 12) % 12 + 1 AS INTEGER) AS last_month,
       months_with_data,
       CAST(last_m - first_m + 1 - months_with_data AS BIGINT) AS missing_months
FROM per_meter
WHERE last_m - first_m + 1 - months_with_data > 0
