SELECT * FROM payments_rollup
