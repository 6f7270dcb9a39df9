-- One row per station code: the live row if there is one, else the first archive row; names trimmed,
-- coordinates outside the globe's ranges dropped to null.
WITH ranked AS (
    SELECT code, trim(name) AS name, lat, lon, list, list_order,
           row_number() OVER (PARTITION BY code ORDER BY CASE WHEN list = 'live' THEN 0 ELSE 1 END, list_order) AS r
    FROM stations
    WHERE code IS NOT NULL
),
live AS (SELECT code, min(list_order) AS live_order FROM stations WHERE list = 'live' AND code IS NOT NULL GROUP BY code)
SELECT ranked.code, ranked.name,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lat END AS lat,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lon END AS lon,
       live.code IS NOT NULL AS live,
       CAST(live.live_order AS INTEGER) AS live_order
FROM ranked LEFT JOIN live ON ranked.code = live.code
WHERE r = 1
