-- Driver features that had been written by the request's time, and whether ignoring writing times gives other values.
WITH r AS (SELECT *, row_number() OVER () AS rid FROM driver_requests),
seen AS (
  SELECT r.rid, s.created IS NULL OR s.created <= r.event_timestamp AS in_time, s.event_timestamp AS stamp, s.created,
         s.conv_rate, s.acc_rate, s.avg_daily_trips
  FROM r JOIN driver_stats s
    ON s.driver_id = r.driver_id AND s.event_timestamp BETWEEN r.event_timestamp - INTERVAL 7 DAY AND r.event_timestamp
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY stamp DESC, created DESC NULLS LAST, conv_rate DESC NULLS LAST,
                               acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS place,
         row_number() OVER (PARTITION BY rid, in_time ORDER BY stamp DESC, created DESC NULLS LAST, conv_rate DESC NULLS LAST,
                            acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS place_in_time
  FROM seen
)
SELECT r.driver_id, r.event_timestamp, r.label_driver_reported_satisfaction, k.conv_rate, k.acc_rate, k.avg_daily_trips,
       k.conv_rate IS DISTINCT FROM a.conv_rate OR k.acc_rate IS DISTINCT FROM a.acc_rate
         OR k.avg_daily_trips IS DISTINCT FROM a.avg_daily_trips AS leaked
FROM r
LEFT JOIN ranked k ON k.rid = r.rid AND k.in_time AND k.place_in_time = 1
LEFT JOIN ranked a ON a.rid = r.rid AND a.place = 1
