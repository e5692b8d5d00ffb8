-- Value count, range and extent per channel.
SELECT provider, channel,
       count(value) FILTER (WHERE NOT isnan(value)) AS n_values,
       min(CAST(value AS DOUBLE)) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(CAST(value AS DOUBLE)) FILTER (WHERE NOT isnan(value)) AS max_value,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max,
       count(DISTINCT (latitude, longitude)) AS n_cells
FROM grid_fields GROUP BY provider, channel
