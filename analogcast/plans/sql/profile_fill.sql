-- Cell statistics completed to the full 7 x 288 grid of every profiled segment: an empty cell takes the
-- previous slot's value of its weekday, the segment mean before the first occupied slot.
WITH raw AS ({raw_profile_quantiles}),
segs AS (SELECT DISTINCT pair_id, mean_speed FROM raw),
grid AS (
    SELECT s.pair_id, s.mean_speed, CAST(g.ws // 288 AS INTEGER) AS dow, CAST(g.ws % 288 AS INTEGER) AS slot
    FROM segs s CROSS JOIN range(0, 2016) g(ws)
),
j AS (
    SELECT g.pair_id, g.dow, g.slot, g.mean_speed, r.p_min, r.p10, r.p25, r.p50, r.p75, r.p90, r.p_max
    FROM grid g LEFT JOIN raw r ON g.pair_id = r.pair_id AND g.dow = r.dow AND g.slot = r.slot
),
filled AS (
    SELECT pair_id, dow, slot,
           COALESCE(last_value(p_min IGNORE NULLS) OVER w, mean_speed) AS p_min,
           COALESCE(last_value(p10 IGNORE NULLS) OVER w, mean_speed) AS p10,
           COALESCE(last_value(p25 IGNORE NULLS) OVER w, mean_speed) AS p25,
           COALESCE(last_value(p50 IGNORE NULLS) OVER w, mean_speed) AS p50,
           COALESCE(last_value(p75 IGNORE NULLS) OVER w, mean_speed) AS p75,
           COALESCE(last_value(p90 IGNORE NULLS) OVER w, mean_speed) AS p90,
           COALESCE(last_value(p_max IGNORE NULLS) OVER w, mean_speed) AS p_max
    FROM j
    WINDOW w AS (PARTITION BY pair_id, dow ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM filled
