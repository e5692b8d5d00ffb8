-- Landed rows inside the box 58..74.5 N, 14.8..8 W.
SELECT file_id, provider, init_time, step_minutes, latitude, longitude, channel, value FROM grid_fields
WHERE latitude BETWEEN 58.0 AND 74.5
  AND (CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END) BETWEEN -14.8 AND -8.0
