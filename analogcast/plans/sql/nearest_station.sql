-- For every located segment, the live station with a code and possible coordinates that is nearest in
-- squared degree distance; equal distances go to the lower list position.
WITH c AS ({segment_centroids}),
s AS (
    SELECT code, lat, lon, list_order FROM stations
    WHERE list = 'live' AND code IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
d AS (
    SELECT c.pair_id, s.code AS station_code, s.list_order,
           (c.lat - s.lat) * (c.lat - s.lat) + (c.lon - s.lon) * (c.lon - s.lon) AS dist2
    FROM c CROSS JOIN s
)
SELECT pair_id, station_code, dist2
FROM (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY dist2, list_order) AS r FROM d)
WHERE r = 1
