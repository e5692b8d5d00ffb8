-- Without bounds, every global run is a training time.
SELECT DISTINCT init_time AS t0, 'train' AS split FROM grid_fields WHERE provider = 'gfs'
