-- Raw archive lines in which no text cell is the missing-value sentinel.
SELECT seq, pair_id, insert_time, speed
FROM readings
WHERE insert_time IS DISTINCT FROM '\N' AND speed IS DISTINCT FROM '\N'
