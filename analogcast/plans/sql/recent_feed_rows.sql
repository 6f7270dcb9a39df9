-- One row per element of every list in valid recent-feed payloads, newest last: position from 0,
-- age 0 for the newest, the element as a double or null.
WITH docs AS (
    SELECT snapshot_id, CAST(body AS JSON) AS j
    FROM feed_snapshots
    WHERE feed = 'recent' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
keyed AS (
    SELECT snapshot_id, j,
           COALESCE(try_strptime(j ->> '$.Start', '%Y-%m-%dT%H:%M:%S'), try_strptime(j ->> '$.Start', '%Y-%m-%dT%H:%M')) AS start,
           unnest(json_keys(j)) AS k
    FROM docs
),
lists AS (
    SELECT snapshot_id, start, k, j -> ('$."' || k || '"') AS v
    FROM keyed
    WHERE k <> 'Start' AND TRY_CAST(k AS BIGINT) IS NOT NULL
),
items AS (
    SELECT snapshot_id, start, k, v, json_array_length(v) AS n, unnest(range(CAST(json_array_length(v) AS BIGINT))) AS pos
    FROM lists
    WHERE json_type(v) = 'ARRAY'
)
SELECT snapshot_id, start, CAST(k AS BIGINT) AS pair_id, CAST(pos AS INTEGER) AS pos,
       CAST(n - 1 - pos AS INTEGER) AS age,
       TRY_CAST(json_extract_string(v, '$[' || pos || ']') AS DOUBLE) AS speed
FROM items
