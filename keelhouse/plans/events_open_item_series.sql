-- Daily open items in January 2024 from the events feed (key user_id, tracked event_type).
WITH feed AS (
    SELECT user_id, event_type, ts, event_id,
           CAST(ts - INTERVAL 5 HOUR AS DATE) + 1 AS load_day
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, load_day
                                 ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST) AS rn
    FROM feed
), days AS (
    SELECT * FROM ranked WHERE rn = 1
), chg AS (
    SELECT *, lag(event_type) OVER w AS prev_type, row_number() OVER w AS k
    FROM days WINDOW w AS (PARTITION BY user_id ORDER BY load_day)
), kept AS (
    SELECT * FROM chg WHERE k = 1 OR prev_type IS DISTINCT FROM event_type
), versions AS (
    SELECT user_id, event_type, load_day AS eff,
           coalesce(lead(load_day) OVER (PARTITION BY user_id ORDER BY load_day) - 1, DATE '9999-12-31') AS end_d
    FROM kept
), cal AS (
    SELECT CAST(d AS DATE) AS DAY FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d)
)
SELECT cal.DAY, count(v.user_id) AS OPEN_ITEMS
FROM cal LEFT JOIN versions v
  ON v.eff <= cal.DAY AND cal.DAY <= v.end_d
 AND (v.event_type IS NULL OR v.event_type NOT IN ('purchase', 'error'))
GROUP BY cal.DAY
ORDER BY cal.DAY
