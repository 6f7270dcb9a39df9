-- The filled profile smoothed with the mean of slots i-6..i+5 wrapping inside the weekday, rounded half
-- away from zero.
WITH filled AS ({profile_fill}),
padded AS (
    SELECT * FROM filled
    UNION ALL SELECT pair_id, dow, slot - 288, p_min, p10, p25, p50, p75, p90, p_max FROM filled WHERE slot >= 282
    UNION ALL SELECT pair_id, dow, slot + 288, p_min, p10, p25, p50, p75, p90, p_max FROM filled WHERE slot < 5
),
smoothed AS (
    SELECT pair_id, dow, slot,
           round(round(avg(p_min) OVER s, 6)) AS p_min,
           round(round(avg(p10) OVER s, 6)) AS p10,
           round(round(avg(p25) OVER s, 6)) AS p25,
           round(round(avg(p50) OVER s, 6)) AS p50,
           round(round(avg(p75) OVER s, 6)) AS p75,
           round(round(avg(p90) OVER s, 6)) AS p90,
           round(round(avg(p_max) OVER s, 6)) AS p_max
    FROM padded
    WINDOW s AS (PARTITION BY pair_id, dow ORDER BY slot ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
)
SELECT * FROM smoothed WHERE slot BETWEEN 0 AND 287
