-- Each clean reading's departure from its profile cell's median, rounded to hundredths half away from zero.
SELECT c.seq, c.pair_id, c.tick, c.speed, p.p50,
       round(round(c.speed - p.p50, 6), 2) AS residual
FROM ({clean_readings}) c
JOIN ({weekly_profile}) p ON c.pair_id = p.pair_id AND c.dow = p.dow AND c.slot = p.slot
