-- Axis sizes, channels and run range per provider.
SELECT provider,
       count(DISTINCT init_time) AS n_runs, count(DISTINCT step_minutes) AS n_steps,
       count(DISTINCT latitude) AS n_latitudes, count(DISTINCT longitude) AS n_longitudes,
       list_sort(list(DISTINCT channel)) AS channels,
       min(init_time) AS first_init, max(init_time) AS last_init,
       count(DISTINCT init_time + to_minutes(CAST(step_minutes AS BIGINT))) AS n_valid_times
FROM grid_fields GROUP BY provider
