"""Descriptions of the published tables and their columns."""

TABLE_DESCRIPTIONS = {
    "bike_snapshots": "The bike answers of the last load, nested and all text.",
    "weather_records": "The station observations of the last load, nested and all text.",
    "bike_staging": "One typed row per readable station entry of the last load.",
    "weather_staging": "One typed row per readable observation of the last load; -99 is null.",
    "dim_bike_stations": "The distinct attributes of the bike stations in the last load.",
    "dim_weather_stations": "The distinct attributes of the weather stations in the last load.",
    "fact_bike_status": "The bikes and docks of each station at each request.",
    "fact_weather": "The measures of each weather station at each observation.",
}

COLUMN_DESCRIPTIONS = {
    "file_id": "The landed file that the row came from.",
    "feed_id": "The polled source.",
    "landed_at": "When the file landed.",
    "folder_day": "The local day of the file's folder.",
    "line_no": "The station's place in its file, from 1.",
    "updated_at": "The time of the request, as sent.",
    "retcode": "The answer code, as sent.",
    "retval": "One entry per bike station, as sent.",
    "stationid": "The weather station's code, as sent.",
    "stationname": "The weather station's name, as sent.",
    "obstime": "The time of the observation, as sent.",
    "geoinfo": "The station's place and coordinates, as sent.",
    "weatherelement": "The observed measures, as sent.",
    "surrogate_key": "The row's key, the same in every run.",
    "station_id": "The station, the same in all feeds.",
    "station_id_key": "The station_id in dim_bike_stations.",
    "weather_station_id_key": "The station_id in dim_weather_stations.",
    "station_name": "The station's name.",
    "district": "The station's district; names recur between cities.",
    "address": "The station's street address.",
    "latitude": "Degrees north.",
    "longitude": "Degrees east.",
    "api_request_at": "When the bike feed was asked.",
    "data_updated_at": "When the station last reported, on its own local clock.",
    "available_bikes": "Bikes ready to be taken.",
    "empty_docks": "Docks free for a return.",
    "total_docks": "All docks of the station.",
    "is_active": "1 while the station is in service.",
    "electric_bikes": "Available bikes with a motor.",
    "normal_bikes": "Available bikes without a motor.",
    "town_name": "The station's town.",
    "county_name": "The station's county.",
    "town_code": "The official number of the town.",
    "county_code": "The official number of the county.",
    "station_altitude": "Metres above sea level.",
    "coordinate_name": "The datum of the coordinates, always WGS84.",
    "observation_timestamp": "When the weather was observed.",
    "visibility_description": "How far one can see, in words.",
    "air_temperature": "Degrees Celsius.",
    "air_pressure": "Hectopascals at the station.",
    "relative_humidity": "Percent.",
    "wind_speed": "Metres per second.",
    "wind_direction": "Degrees from north that the wind comes from.",
    "uv_index": "The strength of ultraviolet light.",
    "sunshine_duration": "Hours of sun since local midnight.",
    "precipitation": "Millimetres since local midnight.",
    "weather_description": "The state of the sky, in words.",
    "daily_low_temp": "The day's lowest temperature so far, in degrees Celsius.",
    "daily_low_temp_at": "When the lowest temperature occurred.",
    "daily_high_temp": "The day's highest temperature so far, in degrees Celsius.",
    "daily_high_temp_at": "When the highest temperature occurred.",
    "peak_gust_speed": "The strongest gust, in metres per second.",
    "gust_direction": "The direction of that gust, in degrees.",
    "gust_occurred_at": "When that gust occurred.",
    "max_10min_avg_wind_speed": "The strongest ten-minute mean wind, in metres per second.",
    "max_10min_avg_wind_direction": "The direction of that wind, in degrees.",
    "max_10min_avg_wind_at": "When that wind occurred.",
}
