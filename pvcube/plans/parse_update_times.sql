-- Distinct publication stamps parsed to UTC.
SELECT updated_gmt, CASE WHEN regexp_matches(updated_gmt, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$')
          THEN make_timestamp(CAST(substr(updated_gmt, 1, 4) AS BIGINT), CAST(substr(updated_gmt, 6, 2) AS BIGINT),
                              CAST(substr(updated_gmt, 9, 2) AS BIGINT), CAST(substr(updated_gmt, 12, 2) AS BIGINT),
                              CAST(substr(updated_gmt, 15, 2) AS BIGINT),
                              CAST(regexp_extract(updated_gmt, ':(\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1) AS DOUBLE))
               - to_minutes(CASE WHEN regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 0) = '' THEN 0
                                 ELSE (CASE WHEN regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                                      * (CAST(regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 60
                                         + CAST(regexp_extract(updated_gmt, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT)) END)
     END AS updated_utc
FROM (SELECT DISTINCT updated_gmt FROM pv_readings WHERE updated_gmt IS NOT NULL)
