-- Newest statistics row per driver: latest event time, then latest created (missing lowest).
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips
FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC NULLS LAST) AS rn
  FROM driver_stats WHERE driver_id IS NOT NULL
)
WHERE rn = 1
