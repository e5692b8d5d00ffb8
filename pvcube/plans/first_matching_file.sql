-- First matching link of the newest listing per regional run and channel.
WITH served AS (
    SELECT page_id, url, fetched_at,
           regexp_extract_all(html, '(?i)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1) AS hrefs
    FROM index_pages WHERE status_code = 200 AND html IS NOT NULL
), raw_links AS (
    SELECT page_id, url AS page_url, fetched_at,
           unnest(hrefs) AS href, unnest(generate_series(0, len(hrefs) - 1)) AS position
    FROM served
), links AS (
    SELECT page_id, CAST(position AS INTEGER) AS position, fetched_at, page_url,
           CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
                WHEN starts_with(href, '/') THEN regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1) || href
                WHEN starts_with(href, '../') THEN regexp_replace(page_url, '[^/]+/$', '') || substr(href, 4)
                WHEN starts_with(href, './') THEN page_url || substr(href, 3)
                ELSE page_url || href END AS url
    FROM raw_links
)
, chans AS (
    SELECT * FROM (VALUES ('T_2M'), ('CLCT'), ('CLCL'), ('CLCM'), ('CLCH'), ('ASWDIR_S'), ('ASWDIFD_S'),
                          ('ALB_RAD'), ('U_10M'), ('V_10M'), ('RELHUM_2M'), ('TOT_PREC')) c(channel)
), cand AS (
    SELECT l.*, c.channel,
           try_strptime(regexp_extract(regexp_extract(l.url, '([^/]*)$', 1),
                    '^icon-eu_europe_regular-lat-lon_single-level_(\d{10})_', 1), '%Y%m%d%H') AS init_time
    FROM links l JOIN chans c ON ends_with(l.page_url, '/' || lower(c.channel) || '/')
    WHERE regexp_matches(regexp_extract(l.url, '([^/]*)$', 1), '^icon-eu_europe_regular-lat-lon_single-level_\d{10}_')
), ok AS (
    SELECT * FROM cand
    WHERE hour(init_time) IN (0, 6, 12, 18)
      AND ends_with(page_url, '/' || strftime(init_time, '%H') || '/' || lower(channel) || '/')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY init_time, channel ORDER BY fetched_at DESC, page_id DESC, position) AS k
    FROM ok
)
SELECT init_time, channel, page_id, url FROM ranked WHERE k = 1
