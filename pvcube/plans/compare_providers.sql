-- Differences between the global and the regional model at the grid points nearest each supply point.
WITH quantities(quantity, provider, channel, parts) AS (
    VALUES ('shortwave', 'gfs', 'dswrf', 1), ('shortwave', 'icon_eu', 'ASWDIR_S', 2), ('shortwave', 'icon_eu', 'ASWDIFD_S', 2),
           ('temperature', 'gfs', 't', 1), ('temperature', 'icon_eu', 'T_2M', 1), ('cloud', 'gfs', 'tcc', 1), ('cloud', 'icon_eu', 'CLCT', 1),
           ('humidity', 'gfs', 'r', 1), ('humidity', 'icon_eu', 'RELHUM_2M', 1), ('wind_east', 'gfs', 'u10', 1),
           ('wind_east', 'icon_eu', 'U_10M', 1), ('wind_north', 'gfs', 'v10', 1), ('wind_north', 'icon_eu', 'V_10M', 1)
), counted AS (
    SELECT DISTINCT ON (path) file_id FROM (SELECT DISTINCT file_id FROM grid_fields) JOIN landed_files USING (file_id)
    ORDER BY path, landed_at, file_id
), cells AS (
    SELECT DISTINCT ON (file_id, latitude, longitude) *, CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS east
    FROM grid_fields WHERE file_id IN (SELECT file_id FROM counted)
), lines AS (
    SELECT DISTINCT provider, latitude, CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS east FROM grid_fields
), near AS (
    SELECT gsp_id, provider, arg_min(n.latitude, (abs(n.latitude - g.latitude), -n.latitude)) AS latitude,
           arg_min(n.east, (abs(n.east - g.longitude), -n.east)) AS east
    FROM gsp_locations g CROSS JOIN lines n WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL GROUP BY ALL
), found AS (
    SELECT gsp_id, provider, quantity, init_time, step_minutes, sum(CAST(value AS DOUBLE)) AS v
    FROM cells JOIN quantities USING (provider, channel) JOIN near USING (provider, latitude, east)
    WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY gsp_id, provider, quantity, init_time, step_minutes, parts HAVING count(*) = parts
)
SELECT a.quantity, a.step_minutes, count(*) AS n, avg(a.v - b.v) AS mean_difference, avg(abs(a.v - b.v)) AS mean_abs_difference
FROM found a JOIN found b USING (gsp_id, quantity, init_time, step_minutes)
WHERE a.provider = 'gfs' AND b.provider = 'icon_eu' GROUP BY ALL
