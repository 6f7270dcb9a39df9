-- Reading times as YYYYDOY.fff ordinals (zero-based day of year, fraction of the day, three places) and back.
WITH o AS (
    SELECT seq,
           round(round(year(ts) * 1000 + (dayofyear(ts) - 1)
                 + (hour(ts) * 3600 + minute(ts) * 60 + floor(second(ts))) / 86400.0, 6), 3) AS ordinal
    FROM ({timestamp_normalization})
    WHERE ts IS NOT NULL
)
SELECT seq, CAST(ordinal AS DOUBLE) AS ordinal,
       make_date(CAST(floor(ordinal) // 1000 AS INTEGER), 1, 1)::TIMESTAMP
         + to_days(CAST(floor(ordinal) % 1000 AS INTEGER))
         + to_seconds(CAST(round(round((ordinal - floor(ordinal)) * 86400.0, 6)) AS BIGINT)) AS back
FROM o
