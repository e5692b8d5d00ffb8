-- Generation of each supply point from the relative output of its five nearest sites.
WITH pairs AS (
    SELECT gsp_id, site_id, capacity_kwp, row_number() OVER (PARTITION BY gsp_id ORDER BY
               round(sin(radians(s.latitude - g.latitude) / 2) ** 2 + cos(radians(s.latitude)) * cos(radians(g.latitude)) * sin(radians(s.longitude - g.longitude) / 2) ** 2, 15), site_id) AS place
    FROM gsp_locations g CROSS JOIN sites s
    WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
), known AS (
    SELECT DISTINCT site_id, datetime_gmt AS t, generation_kw AS kw FROM site_readings WHERE generation_kw IS NOT NULL
), halves AS (
    SELECT a.site_id, a.t AS time, (a.kw + b.kw) / 2 AS kw FROM known a JOIN known b ON a.site_id = b.site_id AND b.t = a.t - INTERVAL 15 MINUTE
    WHERE minute(a.t) IN (0, 30)
), totals AS (
    SELECT gsp_id, time, CAST(count(*) AS INTEGER) AS n_sites, sum(kw) AS kw, sum(capacity_kwp) AS kwp
    FROM pairs JOIN halves USING (site_id) WHERE place <= 5 GROUP BY gsp_id, time
), capacities AS (
    SELECT gsp_id, datetime_gmt, max(capacity_mwp) AS capacity_mwp FROM pv_readings GROUP BY ALL
)
SELECT t.gsp_id, t.time, t.n_sites, c.capacity_mwp, c.capacity_mwp * t.kw / nullif(t.kwp, 0) AS estimated_mw
FROM totals t ASOF JOIN capacities c ON t.gsp_id = c.gsp_id AND t.time >= c.datetime_gmt
