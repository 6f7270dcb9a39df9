-- Every clean reading of a catalog segment with open bounds: ISO snapped time and
-- the speed capped at 85, null speeds kept.
SELECT pair_id, seq,
       strftime(snapped, '%Y-%m-%dT%H:%M:%S') AS insert_time,
       CASE WHEN speed > 85 THEN 85.0 ELSE speed END AS speed
FROM ({clean_readings})
