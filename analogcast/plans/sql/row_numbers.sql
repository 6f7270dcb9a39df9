-- Row numbers from 0 of each segment's clean readings in time order, copies apart by seq (open bounds).
SELECT seq, pair_id, tick,
       CAST(row_number() OVER (PARTITION BY pair_id ORDER BY tick, seq) - 1 AS INTEGER) AS row_no
FROM ({clean_readings})
