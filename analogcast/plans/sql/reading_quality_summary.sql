-- Per segment of the archive, what validation does to its lines: sentinel lines, unreadable times,
-- blank or unreadable speeds among the rest, kept lines and re-delivered copies among the kept.
WITH t AS (
    SELECT r.seq, r.pair_id, r.speed,
           (r.insert_time IS NOT DISTINCT FROM '\N' OR r.speed IS NOT DISTINCT FROM '\N') AS sentinel,
           n.ts
    FROM readings r JOIN ({timestamp_normalization}) n ON r.seq = n.seq
),
k AS (
    SELECT *,
           CASE WHEN sentinel THEN 'sentinel' WHEN ts IS NULL THEN 'bad_time' ELSE 'kept' END AS kind
    FROM t
),
c AS (
    SELECT *,
           row_number() OVER (PARTITION BY pair_id, kind, ts, speed ORDER BY seq) AS copy_no
    FROM k
)
SELECT c.pair_id,
       EXISTS (SELECT 1 FROM segments s WHERE s.pair_id = c.pair_id) AS in_catalog,
       count(*) AS total_rows,
       count(*) FILTER (WHERE kind = 'sentinel') AS sentinel_rows,
       count(*) FILTER (WHERE kind = 'bad_time') AS bad_time_rows,
       count(*) FILTER (WHERE kind = 'kept' AND TRY_CAST(trim(speed) AS DOUBLE) IS NULL) AS null_speed_rows,
       count(*) FILTER (WHERE kind = 'kept') AS kept_rows,
       count(*) FILTER (WHERE kind = 'kept' AND copy_no > 1) AS copy_rows
FROM c
GROUP BY c.pair_id
