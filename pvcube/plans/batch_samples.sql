-- Sample times numbered per split in batches of eight.
WITH t AS (
    SELECT DISTINCT init_time AS t0 FROM grid_fields WHERE provider = 'gfs'
), cut AS (
    SELECT CAST(CAST(max(t0) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AS c FROM t
), labelled AS (
    SELECT t0, CASE WHEN t0 < c THEN 'train' ELSE 'val' END AS split FROM t, cut
)
, numbered AS (
    SELECT split, t0, row_number() OVER (PARTITION BY split ORDER BY t0) - 1 AS sample_no FROM labelled
)
SELECT split, CAST(floor(sample_no / 8) AS BIGINT) AS batch_no, list(t0 ORDER BY sample_no) AS t0s
FROM numbered GROUP BY split, floor(sample_no / 8)
