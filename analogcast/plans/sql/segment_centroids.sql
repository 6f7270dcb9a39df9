-- Plain mean of each segment polyline's points, repeated points counted each time.
WITH pts AS (SELECT pair_id, unnest(path) AS p FROM segments WHERE path IS NOT NULL)
SELECT pair_id, avg(p[1]) AS lat, avg(p[2]) AS lon, CAST(count(*) AS INTEGER) AS points
FROM pts
GROUP BY pair_id
