-- Trip requests with point-in-time features of the driver (7 days) and of the driver in the zone (3 days).
WITH hourly AS (
  SELECT r.request_id, s.conv_rate, s.acc_rate, s.avg_daily_trips,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s.event_timestamp DESC, s.created DESC NULLS LAST,
           s.conv_rate DESC NULLS LAST, s.acc_rate DESC NULLS LAST, s.avg_daily_trips DESC NULLS LAST) AS place
  FROM trip_requests r JOIN driver_stats s
    ON s.driver_id = r.driver_id AND s.event_timestamp BETWEEN r.event_timestamp - INTERVAL 7 DAY AND r.event_timestamp
),
zone AS (
  SELECT r.request_id, s.conv_rate, s.trips,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s.event_timestamp DESC, s.created DESC NULLS LAST,
           s.conv_rate DESC NULLS LAST, s.trips DESC NULLS LAST) AS place
  FROM trip_requests r JOIN driver_zone_stats s
    ON s.driver_id = r.driver_id AND s.zone_id = r.zone_id
   AND s.event_timestamp BETWEEN r.event_timestamp - INTERVAL 3 DAY AND r.event_timestamp
)
SELECT r.request_id, r.driver_id, r.zone_id, r.event_timestamp, r.label_trip_completed,
       h.conv_rate AS driver_hourly_stats__conv_rate, h.acc_rate AS driver_hourly_stats__acc_rate,
       h.avg_daily_trips AS driver_hourly_stats__avg_daily_trips,
       z.conv_rate AS driver_zone_stats__conv_rate, z.trips AS driver_zone_stats__trips
FROM trip_requests r
LEFT JOIN hourly h ON h.request_id = r.request_id AND h.place = 1
LEFT JOIN zone z ON z.request_id = r.request_id AND z.place = 1
