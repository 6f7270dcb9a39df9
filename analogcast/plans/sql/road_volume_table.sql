-- Road count stations typed: text trimmed with no_data for blanks, -999 for missing numbers, and an
-- ordinal date (year * 1000 + zero-based day of year) read from M/D/YYYY dates only.
SELECT loc_id,
       COALESCE(NULLIF(trim(county), ''), 'no_data') AS county,
       COALESCE(NULLIF(trim(community), ''), 'no_data') AS community,
       COALESCE(NULLIF(trim(on_street), ''), 'no_data') AS on_street,
       COALESCE(NULLIF(trim(from_street), ''), 'no_data') AS from_street,
       COALESCE(NULLIF(trim(to_street), ''), 'no_data') AS to_street,
       COALESCE(NULLIF(trim(approach), ''), 'no_data') AS approach,
       COALESCE(NULLIF(trim(at_street), ''), 'no_data') AS at_street,
       COALESCE(NULLIF(trim(dir), ''), 'no_data') AS dir,
       COALESCE(latitude, -999.0) AS latitude,
       COALESCE(longitude, -999.0) AS longitude,
       COALESCE(latest, -999) AS latest,
       CAST(year(try_strptime(latest_date, '%m/%d/%Y')) * 1000 + dayofyear(try_strptime(latest_date, '%m/%d/%Y')) - 1 AS DOUBLE) AS latest_ordinal,
       latest_date AS latest_date_raw
FROM road_volumes
