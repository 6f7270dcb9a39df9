-- Highest non-null speed of every catalog segment, 0.001 where it has none.
SELECT c.pair_id, COALESCE(m.max_speed, 0.001) AS max_speed
FROM (SELECT DISTINCT pair_id FROM segments) c
LEFT JOIN (SELECT pair_id, max(speed) AS max_speed FROM ({clean_readings}) WHERE speed IS NOT NULL GROUP BY pair_id) m
  ON c.pair_id = m.pair_id
