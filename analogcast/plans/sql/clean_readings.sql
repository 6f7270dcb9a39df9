-- Typed readings on the five-minute grid for catalog segments: lines holding the
-- sentinel or an unreadable time are left out; speed is the trimmed text as a double.
WITH lines AS (
    SELECT seq, pair_id, trim(insert_time) AS t, trim(speed) AS s
    FROM readings
    WHERE pair_id IN (SELECT pair_id FROM segments)
      AND insert_time IS DISTINCT FROM '\N'
      AND speed IS DISTINCT FROM '\N'
),
parsed AS (
    SELECT seq, pair_id, s,
           COALESCE(
               try_strptime(t, '%Y-%m-%d %H:%M:%S'),
               try_strptime(t, '%Y-%m-%d %H:%M'),
               try_strptime(t, '%m/%d/%Y %H:%M:%S'),
               try_strptime(t, '%m/%d/%Y %H:%M')
           ) AS ts
    FROM lines
),
ticked AS (
    SELECT seq, pair_id, ts, CAST(floor((epoch(ts) + 150) / 300) AS BIGINT) AS tick,
           TRY_CAST(s AS DOUBLE) AS speed
    FROM parsed
    WHERE ts IS NOT NULL
)
SELECT seq, pair_id, ts,
       make_timestamp(tick * 300 * 1000000) AS snapped,
       tick,
       CAST((tick + 864) % 2016 AS INTEGER) AS week_slot,
       CAST(((tick + 864) % 2016) // 288 AS INTEGER) AS dow,
       CAST(((tick + 864) % 2016) % 288 AS INTEGER) AS slot,
       speed
FROM ticked
