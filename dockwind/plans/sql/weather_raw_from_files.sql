-- uses: station_elements
SELECT file_id AS row_id, line_no, feed_id, landed_at, folder_day AS landing_day,
       station ->> 'StationId' AS stationid, station ->> 'StationName' AS stationname,
       json_transform(station -> 'ObsTime', '{"DateTime": "TEXT"}') AS obstime,
       json_transform(station -> 'GeoInfo', '{
           "Coordinates": [{"CoordinateName": "TEXT", "StationLatitude": "TEXT",
                            "StationLongitude": "TEXT"}],
           "StationAltitude": "TEXT", "CountyName": "TEXT", "TownName": "TEXT",
           "CountyCode": "TEXT", "TownCode": "TEXT"}') AS geoinfo,
       json_transform(station -> 'WeatherElement', '{
           "Weather": "TEXT", "VisibilityDescription": "TEXT", "SunshineDuration": "TEXT",
           "Now": {"Precipitation": "TEXT"}, "WindDirection": "TEXT", "WindSpeed": "TEXT",
           "AirTemperature": "TEXT", "RelativeHumidity": "TEXT", "AirPressure": "TEXT",
           "UVIndex": "TEXT",
           "Max10MinAverage": {"WindSpeed": "TEXT",
                               "Occurred_at": {"WindDirection": "TEXT", "DateTime": "TEXT"}},
           "GustInfo": {"PeakGustSpeed": "TEXT",
                        "Occurred_at": {"WindDirection": "TEXT", "DateTime": "TEXT"}},
           "DailyExtreme": {
               "DailyHigh": {"TemperatureInfo": {"AirTemperature": "TEXT",
                                                 "Occurred_at": {"DateTime": "TEXT"}}},
               "DailyLow": {"TemperatureInfo": {"AirTemperature": "TEXT",
                                                "Occurred_at": {"DateTime": "TEXT"}}}}}') AS w
FROM station_elements
WHERE json_type(station) = 'OBJECT'
