SELECT * FROM reviews_rollup
