-- Clean readings with both date bounds open.
SELECT seq, pair_id, snapped, speed FROM ({clean_readings})
