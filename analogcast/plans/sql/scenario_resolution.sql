-- Every request resolved: allowed weekdays from its day choice, the mode, the baseline weekday, the start
-- (submitted date at the clock for outlooks, else the submission snapped to five minutes) and its filters.
WITH r AS (
    SELECT request_id, submitted_at, lower(trim(day)) AS d, clock, predict, use_weather, use_traffic,
           CAST((dayofweek(submitted_at) + 6) % 7 AS INTEGER) AS d0
    FROM forecast_requests
),
x AS (
    SELECT *,
           CASE WHEN d = 'today' THEN [d0]
                WHEN d = 'weekday' THEN [0, 1, 2, 3, 4]
                WHEN d = 'weekend' THEN [5, 6]
                WHEN list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'], d) IS NOT NULL
                    THEN [CAST(list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'], d) - 1 AS INTEGER)]
                WHEN regexp_full_match(d, '[0-6]') THEN [CAST(d AS INTEGER)]
           END AS days,
           TRY_CAST(regexp_extract(clock, '^\s*(\d{1,2}):(\d{2})\s*$', 1) AS INTEGER) AS hh,
           TRY_CAST(regexp_extract(clock, '^\s*(\d{1,2}):(\d{2})\s*$', 2) AS INTEGER) AS mm
    FROM r
),
m AS (
    SELECT *,
           CASE WHEN days IS NULL THEN 'invalid' WHEN NOT predict THEN 'report'
                WHEN clock IS NOT NULL THEN 'typical' ELSE 'live' END AS mode
    FROM x
)
SELECT request_id, mode, days,
       CASE WHEN mode = 'typical' THEN
                CASE WHEN d = 'weekend' THEN greatest(5, d0)
                     WHEN d = 'weekday' THEN CASE WHEN d0 >= 5 THEN 1 ELSE d0 END
                     WHEN d = 'today' THEN d0
                     ELSE days[1] END
            ELSE d0 END AS baseline_dow,
       CASE WHEN mode = 'invalid' THEN NULL
            WHEN mode = 'typical' THEN
                CASE WHEN hh BETWEEN 0 AND 23 AND mm BETWEEN 0 AND 59
                     THEN CAST(submitted_at AS DATE)::TIMESTAMP + to_hours(hh) + to_minutes(mm) END
            ELSE make_timestamp(CAST(floor((epoch(submitted_at) + 150) / 300) AS BIGINT) * 300 * 1000000) END AS start,
       CASE WHEN mode = 'typical' THEN false ELSE use_weather END AS use_weather,
       CASE WHEN mode = 'typical' THEN false ELSE use_traffic END AS use_traffic
FROM m
