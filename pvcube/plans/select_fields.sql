-- Decoded rows of the surface fields averaged over the lead interval.
WITH fields(provider, channel, level_type, level, step_type) AS (
    VALUES ('gfs', 'dlwrf', 'surface', NULL, 'avg'),
           ('gfs', 'dswrf', 'surface', NULL, 'avg'),
           ('gfs', 'hcc', 'highCloudLayer', NULL, 'avg'),
           ('gfs', 'lcc', 'lowCloudLayer', NULL, 'avg'),
           ('gfs', 'mcc', 'middleCloudLayer', NULL, 'avg'),
           ('gfs', 'prate', 'surface', NULL, 'avg'),
           ('gfs', 'r', 'heightAboveGround', 2.0, 'instant'),
           ('gfs', 't', 'heightAboveGround', 2.0, 'instant'),
           ('gfs', 'tcc', 'entireAtmosphere', NULL, 'avg'),
           ('gfs', 'u10', 'heightAboveGround', 10.0, 'instant'),
           ('gfs', 'u100', 'heightAboveGround', 100.0, 'instant'),
           ('gfs', 'v10', 'heightAboveGround', 10.0, 'instant'),
           ('gfs', 'v100', 'heightAboveGround', 100.0, 'instant'),
           ('gfs', 'vis', 'surface', NULL, 'instant'),
           ('icon_eu', 'T_2M', 'heightAboveGround', 2.0, 'instant'),
           ('icon_eu', 'CLCT', 'entireAtmosphere', NULL, 'instant'),
           ('icon_eu', 'CLCL', 'lowCloudLayer', NULL, 'instant'),
           ('icon_eu', 'CLCM', 'middleCloudLayer', NULL, 'instant'),
           ('icon_eu', 'CLCH', 'highCloudLayer', NULL, 'instant'),
           ('icon_eu', 'ASWDIR_S', 'surface', NULL, 'accum'),
           ('icon_eu', 'ASWDIFD_S', 'surface', NULL, 'accum'),
           ('icon_eu', 'ALB_RAD', 'surface', NULL, 'avg'),
           ('icon_eu', 'U_10M', 'heightAboveGround', 10.0, 'instant'),
           ('icon_eu', 'V_10M', 'heightAboveGround', 10.0, 'instant'),
           ('icon_eu', 'RELHUM_2M', 'heightAboveGround', 2.0, 'instant'),
           ('icon_eu', 'TOT_PREC', 'surface', NULL, 'accum')
)
SELECT g.file_id, g.provider, g.init_time, g.step_minutes, g.latitude, g.longitude, g.channel, g.value,
       f.level_type, CAST(f.level AS DOUBLE) AS level, f.step_type
FROM grid_fields g JOIN fields f USING (provider, channel)
WHERE f.level_type = 'surface' AND f.step_type = 'avg'
