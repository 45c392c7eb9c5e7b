"""Build and parse the names of landed and archived files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.times import format_stamp, parse_stamp


def snapshot_name(feed_id: Column | str, captured_at: Column | str) -> Column:
    """Build the landing file name for a payload: `<feed>/<timestamp>.json`."""
    return F.concat(feed_id, F.lit("/"), format_stamp(captured_at), F.lit(".json"))


def snapshot_time(name: Column | str) -> Column:
    """Parse the capture time from a name ending in `<timestamp>.json`; null if there is none."""
    return parse_stamp(F.regexp_extract(name, r"(?<![0-9])([0-9]{14})\.json\z", 1))


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)
