-- Channels in data against channels with constants.
WITH d AS (
    SELECT DISTINCT provider, channel, TRUE AS in_data FROM grid_fields
), s AS (
    SELECT provider, channel, bool_or(mean IS NOT NULL) AS has_mean, bool_or(std IS NOT NULL) AS has_std
    FROM channel_stats GROUP BY ALL
), j AS (
    SELECT coalesce(d.provider, s.provider) AS provider, coalesce(d.channel, s.channel) AS channel,
           coalesce(d.in_data, FALSE) AS in_data, coalesce(s.has_mean, FALSE) AS has_mean,
           coalesce(s.has_std, FALSE) AS has_std
    FROM d FULL OUTER JOIN s ON d.provider = s.provider AND d.channel = s.channel
)
SELECT provider, channel, in_data, has_mean, has_std, in_data AND has_mean AND has_std AS usable,
       CASE WHEN in_data AND NOT has_mean THEN 'data_only'
            WHEN has_mean AND NOT in_data THEN 'stats_only' ELSE 'both' END AS status
FROM j
