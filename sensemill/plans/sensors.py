"""Jobs that each decode one sensor table from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensemill.functions.expressions import columns
from sensemill.functions.strict_json import format_fields
from sensemill.operators.decoding import decode
from sensemill.schemas import SENSOR_SCHEMAS
from sensemill.sources.study_data import open_study


def sensor_location(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS and Android location fixes and their sources."""
    return _decode_sensor(spark, folder, "LOCATION")


def sensor_location_more(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the optional attributes of each Android location fix."""
    return _decode_sensor(spark, folder, "LOCATION_MORE")


def sensor_location_ping(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Android location fix attempts."""
    return _decode_sensor(spark, folder, "LOCATION_PING")


def sensor_wifi_connected(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the Wi-Fi network each device was connected to; null while disconnected."""
    return _decode_sensor(spark, folder, "WIFI_CONNECTED")


def sensor_wifi_state(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS Wi-Fi state flags, dropping exact duplicates within each upload."""
    return _decode_sensor(spark, folder, "WIFI_STATE")


def sensor_wifi_scanned(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the access points in Android Wi-Fi scans; an empty scan yields one row with null readings."""
    return _decode_sensor(spark, folder, "WIFI_SCANNED")


def sensor_bluetooth(spark: SparkSession, folder: str) -> DataFrame:
    """Decode detected Bluetooth devices; an empty scan yields one row with null readings."""
    return _decode_sensor(spark, folder, "BLUETOOTH")


def sensor_steps_ios(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS pedometer intervals, with steps, distance and floors."""
    return _decode_sensor(spark, folder, "STEPS_IOS")


def sensor_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Decode step intervals from iOS health samples and the Android step counter."""
    return _decode_sensor(spark, folder, "STEPS")


def sensor_call_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS call events and the entries in Android call-history dumps."""
    return _decode_sensor(spark, folder, "CALL_LOG")


def sensor_sms(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the metadata of each message in Android message-history dumps."""
    return _decode_sensor(spark, folder, "SMS")


def sensor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS activity recognition results and their confidence."""
    return _decode_sensor(spark, folder, "ACTIVITY")


def sensor_brightness(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS screen brightness readings."""
    return _decode_sensor(spark, folder, "BRIGHTNESS")


def sensor_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS and Android screen lock states."""
    return _decode_sensor(spark, folder, "SCREEN")


def sensor_battery_state(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS and Android charging states, normalized to a common set of labels."""
    return _decode_sensor(spark, folder, "BATTERY_STATE")


def sensor_battery_level(spark: SparkSession, folder: str) -> DataFrame:
    """Decode iOS and Android battery levels as integers."""
    return _decode_sensor(spark, folder, "BATTERY_LEVEL")


def sensor_app_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the entries in Android app-usage dumps, timestamped by each app's last use."""
    return _decode_sensor(spark, folder, "APP_USAGE")


def sensor_heart_beat(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the heartbeat (liveness) events sent by the iOS app."""
    return _decode_sensor(spark, folder, "HEART_BEAT")


def sensor_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Android notification events with all fields formatted as a string. The stored table keeps them as a map."""
    return _decode_sensor(spark, folder, "NOTIFICATIONS").withColumns(
        columns(fields=format_fields("fields"))
    )


def sensor_device_info(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each upload's source devices, with model and OS version where available from iOS step samples."""
    return _decode_sensor(spark, folder, "DEVICE_INFO", "upload")


def _decode_sensor(
    spark: SparkSession, folder: str, sensor: str, *leading: str
) -> DataFrame:
    study = open_study(spark, folder)
    return decode(study.events(), sensor, study.config).select(
        *leading, *SENSOR_SCHEMAS[sensor].names
    )
