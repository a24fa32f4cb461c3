"""Reference SQL for the jobs whose result plain SQL can state.

Each statement runs in DuckDB over the tables registered as views under their
names and returns what the job of the same name returns.  The tests compare
every job with its statement; jobs whose result is approximate, random, open
to a choice or a side effect have none.
"""

from roadlake.operators import cameras, crossfeed, fleet, incident_groups, incidents, journeys, trips, weather
from roadlake.plans import pipelines
from roadlake.streaming import jobs

ORACLE_SQL: dict[str, str] = {
    "device_speed_summary": fleet.DEVICE_SPEED_SUMMARY_SQL,
    "fleet_profile": fleet.FLEET_PROFILE_SQL,
    "vehicle_attribute_conflicts": fleet.VEHICLE_ATTRIBUTE_CONFLICTS_SQL,
    "unpack_location": fleet.UNPACK_LOCATION_SQL,
    "device_latest_position": fleet.DEVICE_LATEST_POSITION_SQL,
    "speed_zscore_outliers": fleet.SPEED_ZSCORE_OUTLIERS_SQL,
    "grid_cell_density": fleet.GRID_CELL_DENSITY_SQL,
    "device_daily_activity": fleet.DEVICE_DAILY_ACTIVITY_SQL,
    "device_trips": fleet.DEVICE_TRIPS_SQL,
    "speeding_episodes": fleet.SPEEDING_EPISODES_SQL,
    "speed_histogram_by_vehicle_type": fleet.SPEED_HISTOGRAM_BY_VEHICLE_TYPE_SQL,
    "weather_hourly_averages": weather.WEATHER_HOURLY_AVERAGES_SQL,
    "temperature_extremes_by_day": weather.TEMPERATURE_EXTREMES_BY_DAY_SQL,
    "air_quality_alerts": weather.AIR_QUALITY_ALERTS_SQL,
    "rolling_daily_air_quality": weather.ROLLING_DAILY_AIR_QUALITY_SQL,
    "incidents_by_type_status": incidents.INCIDENTS_BY_TYPE_STATUS_SQL,
    "incident_rollup": incidents.INCIDENT_ROLLUP_SQL,
    "weather_at_incidents": incidents.WEATHER_AT_INCIDENTS_SQL,
    "incident_rate_by_weather": incidents.INCIDENT_RATE_BY_WEATHER_SQL,
    "incident_resolution_times": incidents.INCIDENT_RESOLUTION_TIMES_SQL,
    "incident_camera_evidence": incidents.INCIDENT_CAMERA_EVIDENCE_SQL,
    "merge_incident_reports": incident_groups.MERGE_INCIDENT_REPORTS_SQL,
    "trip_report": trips.TRIP_REPORT_SQL,
    "camera_travel_times": cameras.CAMERA_TRAVEL_TIMES_SQL,
    "camera_hourly_counts": cameras.CAMERA_HOURLY_COUNTS_SQL,
    "top_busiest_cameras": cameras.TOP_BUSIEST_CAMERAS_SQL,
    "speed_by_weather_condition": crossfeed.SPEED_BY_WEATHER_CONDITION_SQL,
    "gps_vehicle_speed_gap": crossfeed.GPS_VEHICLE_SPEED_GAP_SQL,
    "cross_feed_location_mismatch": crossfeed.CROSS_FEED_LOCATION_MISMATCH_SQL,
    "asof_weather_for_vehicle": crossfeed.ASOF_WEATHER_FOR_VEHICLE_SQL,
    "observation_completeness": crossfeed.OBSERVATION_COMPLETENESS_SQL,
    "device_inventory": crossfeed.DEVICE_INVENTORY_SQL,
    "feed_quality_profile": crossfeed.FEED_QUALITY_PROFILE_SQL,
    "arrival_flags": journeys.ARRIVAL_FLAGS_SQL,
    "journey_until_arrival": journeys.JOURNEY_UNTIL_ARRIVAL_SQL,
    "split_observations": journeys.SPLIT_OBSERVATIONS_SQL,
    "stream_windowed_device_speed": jobs.WINDOWED_DEVICE_SPEED_SQL,
    "stream_sliding_weather": jobs.SLIDING_WEATHER_SQL,
    "stream_arrival_times": jobs.ARRIVAL_TIMES_SQL,
    "stream_device_sessions": jobs.DEVICE_SESSIONS_SQL,
    "stream_feed_counts": jobs.FEED_COUNTS_SQL,
    "stream_vehicle_weather_join": jobs.VEHICLE_WEATHER_JOIN_SQL,
    "ingest_to_sql_tables": pipelines.INGEST_TO_SQL_TABLES_SQL,
    "journey_report_end_to_end": pipelines.JOURNEY_REPORT_END_TO_END_SQL,
    "register_feed_tables": pipelines.REGISTER_FEED_TABLES_SQL,
    "device_silence_report": fleet.DEVICE_SILENCE_REPORT_SQL,
    "camera_snapshot_coverage": cameras.CAMERA_SNAPSHOT_COVERAGE_SQL,
    "trip_origin_destination": fleet.TRIP_ORIGIN_DESTINATION_SQL,
    "feed_delivery_gaps": crossfeed.FEED_DELIVERY_GAPS_SQL,
}
