-- Regional runs merged wide; runs with disagreeing repeats left out.
WITH r AS (
    SELECT init_time, step_minutes, latitude, longitude, channel,
           CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS DOUBLE) END AS v
    FROM grid_fields WHERE provider = 'icon_eu'
), per_cell AS (
    SELECT init_time, step_minutes, latitude, longitude, channel, min(v) AS lo, max(v) AS hi
    FROM r GROUP BY ALL
), bad AS (
    SELECT DISTINCT init_time FROM per_cell WHERE lo <> hi
)
SELECT init_time, step_minutes, latitude, longitude,
       max(lo) FILTER (WHERE channel = 'T_2M') AS T_2M,
       max(lo) FILTER (WHERE channel = 'CLCT') AS CLCT,
       max(lo) FILTER (WHERE channel = 'CLCL') AS CLCL,
       max(lo) FILTER (WHERE channel = 'CLCM') AS CLCM,
       max(lo) FILTER (WHERE channel = 'CLCH') AS CLCH,
       max(lo) FILTER (WHERE channel = 'ASWDIR_S') AS ASWDIR_S,
       max(lo) FILTER (WHERE channel = 'ASWDIFD_S') AS ASWDIFD_S,
       max(lo) FILTER (WHERE channel = 'ALB_RAD') AS ALB_RAD,
       max(lo) FILTER (WHERE channel = 'U_10M') AS U_10M,
       max(lo) FILTER (WHERE channel = 'V_10M') AS V_10M,
       max(lo) FILTER (WHERE channel = 'RELHUM_2M') AS RELHUM_2M,
       max(lo) FILTER (WHERE channel = 'TOT_PREC') AS TOT_PREC
FROM per_cell WHERE init_time NOT IN (SELECT init_time FROM bad)
GROUP BY init_time, step_minutes, latitude, longitude
