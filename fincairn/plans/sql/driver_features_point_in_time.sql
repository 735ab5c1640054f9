-- Point-in-time driver features with a seven-day time to live; every request row kept once.
WITH r AS (SELECT *, row_number() OVER () AS rid FROM driver_requests),
c AS (
  SELECT r.rid, s.conv_rate, s.acc_rate, s.avg_daily_trips,
         row_number() OVER (PARTITION BY r.rid ORDER BY s.event_timestamp DESC, s.created DESC NULLS LAST) AS rn
  FROM r JOIN driver_stats s
    ON s.driver_id = r.driver_id AND s.event_timestamp <= r.event_timestamp
   AND s.event_timestamp >= r.event_timestamp - INTERVAL 7 DAY
)
SELECT r.driver_id, r.event_timestamp, r.label_driver_reported_satisfaction, c.conv_rate, c.acc_rate, c.avg_daily_trips
FROM r LEFT JOIN c ON c.rid = r.rid AND c.rn = 1
