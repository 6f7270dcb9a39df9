-- Snapped time and calendar keys of every raw line whose time parses; the hour key is the nearest hour.
WITH t AS (
    SELECT seq, CAST(floor((epoch(ts) + 150) / 300) AS BIGINT) AS tick
    FROM ({timestamp_normalization})
    WHERE ts IS NOT NULL
)
SELECT seq,
       make_timestamp(tick * 300 * 1000000) AS snapped,
       tick,
       CAST((tick + 864) % 2016 AS INTEGER) AS week_slot,
       CAST(((tick + 864) % 2016) // 288 AS INTEGER) AS dow,
       CAST(((tick + 864) % 2016) % 288 AS INTEGER) AS slot,
       (tick + 6) // 12 AS hour_key
FROM t
