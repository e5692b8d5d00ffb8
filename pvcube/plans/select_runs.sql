-- Landed rows of runs in January of any year.
SELECT file_id, provider, init_time, step_minutes, latitude, longitude, channel, value FROM grid_fields WHERE month(init_time) = 1
