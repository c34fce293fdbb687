WITH pieces AS (
    SELECT *,
           [regexp_extract(
                t,
                '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)'
                    || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
                ['clock', 'sign', 'hh', 'mm']
            ) FOR t IN [create_time, end_time]] AS written
    FROM cloud_operations
), parsed AS (
    SELECT *,
           [try_cast(w.clock AS TIMESTAMP)
                - to_minutes(if(w.sign = '-', -1, 1) * coalesce(try_cast(w.hh AS INT) * 60 + try_cast(w.mm AS INT), 0))
            FOR w IN written] AS times
    FROM pieces
), timed AS (
    SELECT *, times[1] AS created,
           CASE WHEN times[2] >= times[1] THEN (epoch_us(times[2]) - epoch_us(times[1])) // 1000000 END AS s
    FROM parsed
)
SELECT poll_id, created,
       strftime(created, '%Y-%m-%dT%H:%MZ') AS created_minute,
       replace(if(create_time SIMILAR TO '.*\.\d{3,}Z', left(create_time, 23), create_time), 'T', ' ')
           AS created_display,
       epoch_ms(nullif(queued_ms, 0)) AS queued,
       s AS seconds,
       CASE WHEN s = 0 THEN '<1S'
            WHEN s > 0
            THEN concat(nullif(s // 3600, 0) || 'H', nullif(s // 60 % 60, 0) || 'M', nullif(s % 60, 0) || 'S')
       END AS duration_text,
       regexp_replace(
           CASE WHEN s < 60 THEN s || ' seconds'
                WHEN s < 3600 THEN s // 60 || ' minutes'
                WHEN s < 86400 THEN s // 3600 || ' hours'
                ELSE s // 86400 || ' days' END,
           '^(1 \w+)s$', '\1'
       ) AS coarse_text
FROM timed
WHERE created >= TIMESTAMP '2024-03-05'
