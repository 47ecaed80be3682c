-- meter_dimension_changes: reference SQL (DuckDB dialect) over the tables registered as views.
SELECT cups, count(*) AS combinations, count(DISTINCT tarifa) AS tariffs,
       min(first_p) AS first_periodo, max(last_p) AS last_periodo
FROM (SELECT cups, tarifa, provincia, municipio, min(periodo) AS first_p, max(periodo) AS last_p
      FROM meter_readings
      WHERE cups IS NOT NULL
      GROUP BY cups, tarifa, provincia, municipio) AS combos
GROUP BY cups
HAVING count(*) > 1
