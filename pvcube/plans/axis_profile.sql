-- Point count, extent and spacing of each axis.
WITH v AS (
    SELECT DISTINCT provider, 'latitude' AS axis, latitude AS x FROM grid_fields
    UNION
    SELECT DISTINCT provider, 'longitude' AS axis, longitude AS x FROM grid_fields
), d AS (
    SELECT provider, axis, x, x - lag(x) OVER (PARTITION BY provider, axis ORDER BY x) AS dx FROM v
)
SELECT provider, axis, count(*) AS n_points, min(x) AS min_value, max(x) AS max_value,
       min(dx) AS spacing,
       CASE WHEN min(dx) IS NULL THEN NULL ELSE max(dx) - min(dx) <= 1e-9 END AS regular
FROM d GROUP BY provider, axis
