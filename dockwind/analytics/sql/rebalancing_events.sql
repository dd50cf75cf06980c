-- uses: usable_readings, steps
SELECT station_id, api_request_at AS event_at, previous_at, bikes_before,
       available_bikes AS bikes_after, if(change > 0, 'delivery', 'removal') AS move_type,
       (SELECT min(r.api_request_at) FROM usable_readings r
        WHERE r.station_id = s.station_id AND (r.available_bikes = 0 OR r.empty_docks = 0)
          AND r.api_request_at > s.api_request_at
          AND r.api_request_at <= s.api_request_at + INTERVAL 6 HOUR) AS next_stockout_at
FROM steps s
WHERE abs(change) >= 8 AND abs(change) >= 0.4 * total_docks
