-- Landed rows with longitudes in the -180..180 convention.
SELECT file_id, provider, init_time, step_minutes, latitude,
       CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS longitude, channel, value
FROM grid_fields
