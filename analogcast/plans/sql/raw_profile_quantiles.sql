-- Exact statistics of every occupied (segment, weekday, slot) cell, with linear
-- interpolation between ranks, and the segment's mean speed.
WITH c AS (SELECT * FROM ({clean_readings}) WHERE speed IS NOT NULL)
SELECT c.pair_id, dow, slot, count(*) AS n,
       min(speed) AS p_min,
       quantile_cont(speed, 0.10) AS p10,
       quantile_cont(speed, 0.25) AS p25,
       quantile_cont(speed, 0.50) AS p50,
       quantile_cont(speed, 0.75) AS p75,
       quantile_cont(speed, 0.90) AS p90,
       max(speed) AS p_max,
       any_value(m.mean_speed) AS mean_speed
FROM c JOIN (SELECT pair_id, avg(speed) AS mean_speed FROM c GROUP BY pair_id) m ON c.pair_id = m.pair_id
GROUP BY c.pair_id, dow, slot
