-- Clean readings of every catalog segment at 08:00 (slot 96) on weekdays.
SELECT seq, pair_id, snapped, dow, slot, speed FROM ({clean_readings}) WHERE dow BETWEEN 0 AND 4 AND slot = 96
