"""Study protocol configuration."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

_EXPORT_TYPES = {
    **dict.fromkeys(["response_id", "created_ms", "sent_ms"], "bigint"),
    **dict.fromkeys(["mood", "stress", "sleep_quality", "energy"], "int"),
}


@dataclass(frozen=True)
class StudyConfig:
    """Participation requirements and calendar settings for a study.

    Attributes:
        zone: Time zone that defines day boundaries.
        study_days: Length of a study window, including the first and last day.
        expected_surveys: Number of prompts that a participant receives.
        tutorial_surveys: Number of practice surveys before the first prompt.
        participant_pattern: Regex that extracts the participant identifier from a code.
        core_sensors: Sensors that determine whether a day counts as having sensor data.
        charted_sensors: Sensors shown in timelines and heat maps.
        daytime_hours: Local hours during which phones are expected to report data (end exclusive).
        earliest_app_usage_ms: App-usage values below this epoch are counters rather than timestamps.
        history_length: Maximum number of characters retained from a coaching variable's history.
        discharge_variable: Coaching variable that holds the hospital discharge date.
        export_types: SQL types of columns in the survey and coaching exports. Other columns remain strings.
        live_buckets: Number of buckets per live table, keyed by account or code. A batch rewrites only the affected
            buckets, so large studies should use thousands.
    """

    zone: str = "Europe/Zurich"
    study_days: int = 28
    expected_surveys: int = 70
    tutorial_surveys: int = 1
    participant_pattern: str = "^B?MC_[0-9]{4}"
    core_sensors: tuple[str, ...] = (
        "LOCATION",
        "ACTIVITY",
        "WIFI_CONNECTED",
        "BLUETOOTH",
        "SCREEN",
    )
    charted_sensors: tuple[str, ...] = ("ACTIVITY", "LOCATION", "BLUETOOTH")
    daytime_hours: tuple[int, int] = (8, 18)
    earliest_app_usage_ms: int = 1696090012000
    history_length: int = 10000
    discharge_variable: str = "$endOfRehaDay"
    export_types: dict[str, str] = field(default_factory=_EXPORT_TYPES.copy)
    live_buckets: int = 16

    def __post_init__(self) -> None:
        if self.study_days < 1 or self.expected_surveys < 1 or not self.core_sensors:
            raise ValueError(
                "A study needs at least one day, one expected survey and one core sensor"
            )
        if not 0 <= self.daytime_hours[0] < self.daytime_hours[1] <= 24:
            raise ValueError(
                f"daytime_hours must be a range within a day, not {self.daytime_hours}"
            )

    @classmethod
    def from_json(cls, text: str) -> StudyConfig:
        """Build a config from a JSON object, using defaults for omitted settings."""
        settings = json.loads(text).items()
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings
            }
        )

    def to_json(self) -> str:
        """Serialize the config to JSON that :meth:`from_json` can load."""
        return json.dumps(asdict(self), indent=2)


DEFAULT_CONFIG = StudyConfig()
