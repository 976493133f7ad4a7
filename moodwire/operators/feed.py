"""Format scored messages for display in the chat feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.functions.clock import format_time
from moodwire.functions.display import emotion_icon, sentiment_color
from moodwire.operators.records import decode_scored_records

FEED_LINE_SCHEMA = (
    "record_id bigint, timestamp timestamp, chatter_name string, clock string, emotion string, "
    "icon string, color string, content string"
)


def chat_feed(records: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Build a feed line for each valid scored-topic record, with ``clock`` in ``timezone``."""
    # Parse the score as a double, as browsers do; float rounding would change some colours.
    fields = ["timestamp", "chatter_name", "sentiment", "emotion", "content"]
    messages = decode_scored_records(records, fields, sentiment_type="double")
    return messages.filter(~col("corrupt")).select(
        "record_id",
        "timestamp",
        "chatter_name",
        format_time(col("timestamp"), "HH:mm:ss", timezone).alias("clock"),
        "emotion",
        emotion_icon(col("emotion")).alias("icon"),
        sentiment_color(col("sentiment")).alias("color"),
        "content",
        *{"replaces"}.intersection(records.columns),
    )
