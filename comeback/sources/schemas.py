"""Schemas and value ranges of the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# Maximum values of the unsigned 32-, 16- and 8-bit fields in the app's log files.
MAX_ID = 4294967295
MAX_DEVICE = 65535
MAX_CODE = 255

# The codes the app is known to emit. Actions are play, like, follow, share, report and hide.
REGISTER_TYPES = tuple(range(12))
PAGES = (0, 1, 2, 3, 4)
ACTIONS = (0, 1, 2, 3, 4, 5)
COMMON_ACTIONS = (0, 1, 2, 3)


@dataclass(frozen=True)
class LogSchema:
    """Schema of an app log: its columns in file order, each with its maximum allowed value."""

    name: str
    limits: dict[str, int]

    @property
    def table(self) -> str:
        return f"{self.name}_log"

    @property
    def day_column(self) -> str:
        return f"{self.name}_day"

    @property
    def columns(self) -> list[str]:
        return list(self.limits)

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    column, LongType() if max_value == MAX_ID else IntegerType()
                )
                for column, max_value in self.limits.items()
            ]
        )

    def common_name(self, column: str) -> str:
        """Return the normalized column name, mapping the log's day column to ``day``."""
        return "day" if column == self.day_column else column


REGISTER = LogSchema(
    "register",
    {
        "user_id": MAX_ID,
        "register_day": MAX_CODE,
        "register_type": MAX_CODE,
        "device_type": MAX_DEVICE,
    },
)
LAUNCH = LogSchema("launch", {"user_id": MAX_ID, "launch_day": MAX_CODE})
VIDEO = LogSchema("video", {"user_id": MAX_ID, "video_day": MAX_CODE})
ACTIVITY = LogSchema(
    "activity",
    {
        "user_id": MAX_ID,
        "activity_day": MAX_CODE,
        "page": MAX_CODE,
        "video_id": MAX_ID,
        "author_id": MAX_ID,
        "action_type": MAX_CODE,
    },
)

LOGS = {log.name: log for log in (REGISTER, LAUNCH, VIDEO, ACTIVITY)}

# Logs that count as user activity. Registration does not count.
EVENT_LOGS = ("launch", "video", "activity")

# SQL type of every log column, keyed by normalized name.
COMMON_COLUMNS = {
    log.common_name(field.name): field.dataType.simpleString()
    for log in LOGS.values()
    for field in log.schema
}

RAW_LINES_SCHEMA = "file_name string, line_no bigint, log_name string, line_text string"
FOLD_SCORES_SCHEMA = "user_id bigint, snapshot_id bigint, fold int, probability double"
CATALOG_SCHEMA = (
    "feature_name string, importance bigint, r_value double, p_value double"
)
