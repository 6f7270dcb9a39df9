-- Every raw line's time read from either date style (trimmed), null when neither form or an impossible date.
SELECT seq,
       COALESCE(
           try_strptime(trim(insert_time), '%Y-%m-%d %H:%M:%S'),
           try_strptime(trim(insert_time), '%Y-%m-%d %H:%M'),
           try_strptime(trim(insert_time), '%m/%d/%Y %H:%M:%S'),
           try_strptime(trim(insert_time), '%m/%d/%Y %H:%M')
       ) AS ts
FROM readings
