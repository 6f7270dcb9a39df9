-- One row per segment entry of every valid current-feed payload: the stamp read as wall-clock time,
-- the speed from a number or numeric text, the stale flag from true/false or 1/0.
WITH docs AS (
    SELECT snapshot_id, landed_at, CAST(body AS JSON) AS j
    FROM feed_snapshots
    WHERE feed = 'current' AND json_valid(body)
),
stamped AS (
    SELECT snapshot_id, landed_at, j,
           try_strptime(regexp_extract(j ->> '$.lastUpdated', '^\s*\w{3}\s+(\w{3}\s+\d{1,2}\s+\d{4}\s+\d{1,2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS as_of
    FROM docs
),
entries AS (
    SELECT snapshot_id, landed_at, as_of, unnest(json_keys(j, '$.pairData')) AS k, j
    FROM stamped
    WHERE json_type(j, '$.pairData') = 'OBJECT' AND as_of IS NOT NULL
)
SELECT snapshot_id, landed_at, as_of,
       TRY_CAST(k AS BIGINT) AS pair_id,
       TRY_CAST(json_extract_string(j, '$.pairData."' || k || '".speed') AS DOUBLE) AS speed,
       CASE lower(trim(json_extract_string(j, '$.pairData."' || k || '".stale')))
           WHEN 'true' THEN true WHEN '1' THEN true WHEN 'false' THEN false WHEN '0' THEN false END AS stale
FROM entries
WHERE TRY_CAST(k AS BIGINT) IS NOT NULL
