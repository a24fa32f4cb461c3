"""Batch analytics over the stored feeds and the broker archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import (
    cameras,
    crossfeed,
    fleet,
    incident_groups,
    incidents,
    journeys,
    messages,
    sketches,
    trips,
    weather,
)
from roadlake.sources.messages import publish_to_folder
from roadlake.sources.tables import read_table
from roadlake.workspace import new_folder


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, tables_dir, name) for name in crossfeed.FEED_ORDER}


# Vehicle feed


def device_speed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, speed range and mean, first and last time per device."""
    return fleet.device_speed_summary(_t(spark, tables_dir, "vehicle_data"))


def fleet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and readings per make, model, year and fuel type."""
    return fleet.fleet_profile(_t(spark, tables_dir, "vehicle_data"))


def vehicle_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose vehicle records disagree about their attributes."""
    return fleet.vehicle_attribute_conflicts(_t(spark, tables_dir, "vehicle_data"))


def unpack_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle records with numeric latitude and longitude."""
    return fleet.unpack_location(_t(spark, tables_dir, "vehicle_data"))


def device_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known position, time and speed per device."""
    return fleet.device_latest_position(_t(spark, tables_dir, "vehicle_data"))


def trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with distance, speed, weather, cameras and incidents from all five feeds."""
    return trips.trip_report(_feeds(spark, tables_dir))


def speed_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from the device's mean speed."""
    return fleet.speed_zscore_outliers(_t(spark, tables_dir, "vehicle_data"))


def grid_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, devices and mean speed per 0.01-degree cell."""
    return fleet.grid_cell_density(_t(spark, tables_dir, "vehicle_data"))


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, time span and distance travelled per device and day."""
    return fleet.device_daily_activity(_t(spark, tables_dir, "vehicle_data"))


def device_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips separated by more than ten minutes without a reading."""
    return fleet.device_trips(_t(spark, tables_dir, "vehicle_data"))


def speeding_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive readings above 90 per device."""
    return fleet.speeding_episodes(_t(spark, tables_dir, "vehicle_data"))


def approx_distinct_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and estimated distinct devices per hour."""
    return sketches.approx_distinct_devices_hourly(_t(spark, tables_dir, "vehicle_data"))


def approx_speed_quantiles_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate speed quartiles and 90th percentile per make."""
    return sketches.approx_speed_quantiles_by_make(_t(spark, tables_dir, "vehicle_data"))


# Weather feed


def weather_hourly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather summary per condition."""
    return weather.weather_hourly_averages(_t(spark, tables_dir, "weather_data"))


def temperature_extremes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per day with who reported them."""
    return weather.temperature_extremes_by_day(_t(spark, tables_dir, "weather_data"))


def air_quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly cells whose mean air-quality index exceeds 100."""
    return weather.air_quality_alerts(_t(spark, tables_dir, "weather_data"))


def rolling_daily_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily air quality per cell with a trailing seven-day mean."""
    return weather.rolling_daily_air_quality(_t(spark, tables_dir, "weather_data"))


def sample_readings_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of 100 weather readings per condition."""
    return weather.sample_readings_by_condition(_t(spark, tables_dir, "weather_data"))


# Emergency feed


def incidents_by_type_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and affected devices per type and status."""
    return incidents.incidents_by_type_status(_t(spark, tables_dir, "emergency_data"))


def incident_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident counts by condition, type and status with subtotals."""
    return incidents.incident_rollup(_t(spark, tables_dir, "emergency_data"), _t(spark, tables_dir, "weather_data"))


def weather_at_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident with the weather at the same device and time."""
    return incidents.weather_at_incidents(
        _t(spark, tables_dir, "emergency_data"), _t(spark, tables_dir, "weather_data")
    )


def incident_rate_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of observations with an incident, per weather condition."""
    return incidents.incident_rate_by_weather(
        _t(spark, tables_dir, "weather_data"), _t(spark, tables_dir, "emergency_data")
    )


def incident_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from an active report to the next resolved one."""
    return incidents.incident_resolution_times(_t(spark, tables_dir, "emergency_data"))


def camera_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from one camera to the next, per ordered pair of cameras."""
    return cameras.camera_travel_times(_t(spark, tables_dir, "traffic_data"))


def merge_incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, each merged from the reports of its kind that are near in space and time."""
    return incident_groups.merge_incident_reports(_t(spark, tables_dir, "emergency_data"))


def incident_camera_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera records within one kilometre and five minutes of each incident."""
    return incidents.incident_camera_evidence(
        _t(spark, tables_dir, "emergency_data"), _t(spark, tables_dir, "traffic_data")
    )


# Traffic feed


def camera_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, devices and snapshots per camera and hour."""
    return cameras.camera_hourly_counts(_t(spark, tables_dir, "traffic_data"))


def top_busiest_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cameras with the most records."""
    return cameras.top_busiest_cameras(_t(spark, tables_dir, "traffic_data"))


def co_located_device_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices travelling together: linked by shared camera sightings."""
    return cameras.co_located_device_groups(_t(spark, tables_dir, "traffic_data"))


# Across feeds


def speed_by_weather_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle speed per weather condition at the same device and time."""
    return crossfeed.speed_by_weather_condition(
        _t(spark, tables_dir, "vehicle_data"), _t(spark, tables_dir, "weather_data")
    )


def gps_vehicle_speed_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported versus gps-measured speed per device."""
    return crossfeed.gps_vehicle_speed_gap(_t(spark, tables_dir, "vehicle_data"), _t(spark, tables_dir, "gps_data"))


def cross_feed_location_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than ten metres from the vehicle record of the same instant."""
    return crossfeed.cross_feed_location_mismatch(
        _t(spark, tables_dir, "vehicle_data"),
        {name: _t(spark, tables_dir, name) for name in ("traffic_data", "weather_data", "emergency_data")},
    )


def asof_weather_for_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle reading with the latest weather within thirty minutes before it."""
    return crossfeed.asof_weather_for_vehicle(
        _t(spark, tables_dir, "vehicle_data"), _t(spark, tables_dir, "weather_data")
    )


def reassemble_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide observations rebuilt from the five feeds."""
    return crossfeed.reassemble_observations(_feeds(spark, tables_dir))


def observation_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations missing from at least one feed."""
    return crossfeed.observation_completeness(_feeds(spark, tables_dir))


def device_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device seen in any feed, with its feeds, records and time span."""
    return crossfeed.device_inventory(_feeds(spark, tables_dir))


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, NULL, repeat and conflict counts per stored feed."""
    return crossfeed.feed_quality_profile(_feeds(spark, tables_dir))


# Broker archive


def decode_message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode an archived dump into the five feed tables; returns the decoded
    header of every message by broker position."""
    return messages.decode_message_archive(_t(spark, tables_dir, "feed_messages"), new_folder(spark, "decoded_archive"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside messages that cannot yield a usable record, with the reason,
    and decode the rest into the feed tables; returns the quarantine table."""
    quarantine, _ = messages.triage_messages(_t(spark, tables_dir, "feed_messages"), new_folder(spark, "triage"))
    return quarantine


def unknown_fields_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared JSON fields per topic (schema drift)."""
    return messages.unknown_fields_by_topic(_t(spark, tables_dir, "feed_messages"))


def offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets and append times covered per topic partition."""
    return messages.offset_coverage(_t(spark, tables_dir, "feed_messages"))


def ingest_lag_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-to-append lag percentiles per topic."""
    return messages.ingest_lag_by_topic(_t(spark, tables_dir, "feed_messages"))


def watermark_lateness_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a two-minute watermark would call late, per topic."""
    return messages.watermark_lateness_by_topic(_t(spark, tables_dir, "feed_messages"))


def approx_heavy_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending at least one percent of all messages."""
    return sketches.approx_heavy_devices(_t(spark, tables_dir, "feed_messages"))


# Observations


def arrival_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each observation lies in the destination quadrant."""
    return journeys.arrival_flags(_t(spark, tables_dir, "observations"))


def journey_until_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations before each device's first arrival."""
    return journeys.until_arrival(_t(spark, tables_dir, "observations")).select(
        "observationId", "deviceId", "timestamp", "latitude", "longitude"
    )


def split_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five feed records per observation."""
    return journeys.split_observations(_t(spark, tables_dir, "observations"))


def _publish(spark: SparkSession, messages_df: DataFrame, purpose: str) -> DataFrame:
    """Send ``(topic, key, value)`` messages to the broker stand-in folder and
    return what was published."""
    folder = new_folder(spark, purpose)
    publish_to_folder(messages_df, folder)
    return spark.read.parquet(folder).select("topic", "key", "value")


def publish_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each device's observations up to its first arrival as keyed
    messages on the five feed topics; returns the published messages."""
    return _publish(spark, journeys.publish_observations(_t(spark, tables_dir, "observations")), "published")


def route_feeds_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored feed row as a keyed message on its feed's topic;
    returns the published messages."""
    return _publish(spark, journeys.route_feeds_to_topics(_feeds(spark, tables_dir)), "routed")


def speed_histogram_by_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gps speed histogram in 10-unit buckets per vehicle type."""
    return fleet.speed_histogram_by_vehicle_type(_t(spark, tables_dir, "gps_data"))


def feed_freshness_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest append and event time per topic, with the lag between them."""
    return messages.feed_freshness_by_topic(_t(spark, tables_dir, "feed_messages"))


def device_silence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices silent for more than an hour before the fleet's newest reading."""
    return fleet.device_silence_report(_t(spark, tables_dir, "vehicle_data"))


def corridor_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical speed per 0.01-degree cell and hour of week."""
    return fleet.corridor_speed_profile(_t(spark, tables_dir, "vehicle_data"))


def camera_snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of traffic records per camera and day with a decodable snapshot."""
    return cameras.camera_snapshot_coverage(_t(spark, tables_dir, "traffic_data"))


def trip_origin_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips counted by 0.1-degree origin and destination cell."""
    return fleet.trip_origin_destination(_t(spark, tables_dir, "vehicle_data"))


def incident_response_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution times per 0.1-degree cell and incident type."""
    return incidents.incident_response_by_area(_t(spark, tables_dir, "emergency_data"))


def feed_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of observations a device's feed missed while others reported."""
    return crossfeed.feed_delivery_gaps(_feeds(spark, tables_dir))
