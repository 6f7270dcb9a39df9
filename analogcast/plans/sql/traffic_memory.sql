-- Decay-weighted memory of the 72 residuals before each reading of a profiled segment, by row order;
-- partial windows are divided by the weights' total.
WITH n AS (
    SELECT seq, pair_id,
           CAST(row_number() OVER (PARTITION BY pair_id ORDER BY tick, seq) - 1 AS INTEGER) AS row_no,
           COALESCE(residual, 0.0) AS x
    FROM ({reading_residuals})
),
w AS (SELECT lag, weight FROM decay_weights WHERE lag BETWEEN 1 AND 72),
total AS (SELECT sum(weight) AS wsum FROM w),
s AS (
    SELECT a.seq, sum(w.weight * b.x) AS raw
    FROM n a
    JOIN w ON w.lag <= a.row_no
    JOIN n b ON b.pair_id = a.pair_id AND b.row_no = a.row_no - w.lag
    GROUP BY a.seq
)
SELECT n.seq, n.pair_id, n.row_no,
       CASE WHEN n.row_no >= 72 THEN COALESCE(s.raw, 0.0) ELSE COALESCE(s.raw, 0.0) / total.wsum END AS traffic_score
FROM n LEFT JOIN s ON n.seq = s.seq CROSS JOIN total
