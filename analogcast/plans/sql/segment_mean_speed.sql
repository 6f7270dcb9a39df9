-- Count and mean of the non-null speeds of every segment with readings.
SELECT pair_id, count(speed) AS n, avg(speed) AS mean_speed
FROM ({clean_readings})
WHERE speed IS NOT NULL
GROUP BY pair_id
