"""Column expressions for building file paths and extracting keys from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.functions.binding import let

_MAX_FILENAME_BYTES = 255
# Characters that Spark percent-encodes in partition directory names.
_UNSAFE_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def has_extension(path: Column, extensions: Sequence[str]) -> Column:
    """Check if the path has one of the extensions (case-sensitive). True if none are given."""
    conditions = [path.endswith(f".{extension}") for extension in extensions]
    return reduce(or_, conditions) if conditions else F.lit(True)


def parent_folder(path: Column) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def channel_slug(channel_name: Column) -> Column:
    """Normalize a channel name for use in data lake paths."""
    return F.replace(F.lower(channel_name), F.lit(" "), F.lit("_"))


def escape_partition_value(text: Column) -> Column:
    """Percent-encode text for use in a path, so Spark can read it back as a partition value."""

    def escape_char(char: Column) -> Column:
        encoded = F.concat(F.lit("%"), F.hex(char))
        return F.when(char.rlike(_UNSAFE_CHARS_PATTERN), encoded).otherwise(char)

    escaped = F.array_join(F.transform(F.split(text, ""), escape_char), "")
    return F.when(text.rlike(_UNSAFE_CHARS_PATTERN), escaped).otherwise(text)


def is_too_long(filename: Column) -> Column:
    return F.octet_length(filename) > _MAX_FILENAME_BYTES


def safe_filename(text: Column, prefix: str = "", suffix: str = "") -> Column:
    """Build a file name from escaped text, using the text's SHA-256 if the name is too long."""
    hashed_name = F.concat(F.lit(prefix), F.sha2(text, 256), F.lit(suffix))
    escaped_name = F.concat(F.lit(prefix), escape_partition_value(text), F.lit(suffix))
    return let(
        escaped_name,
        lambda name: F.when(is_too_long(name), hashed_name).otherwise(name),
    )


def photo_path(image_root: str, channel_name: Column, message_id: Column) -> Column:
    """Build the storage path for a post's photo."""
    return F.concat(
        F.lit(f"{image_root}/"), channel_name, F.lit("/"), message_id, F.lit(".jpg")
    )


def path_message_id(path: Column) -> Column:
    """Parse the file stem as a bigint message ID, or return null if non-numeric or out of range."""
    digits = F.regexp_extract(
        F.substring_index(path, "/", -1), r"^([0-9]+)(?:\.[^.]*)?\z", 1
    )
    return digits.try_cast("bigint")


def path_channel(path: Column) -> Column:
    """Return the path segment after the first ``images`` segment, or null."""
    return F.get(F.regexp_extract_all(path, F.lit("(?:^|/)images/([^/]*)"), 1), 0)


def path_date(path: Column) -> Column:
    """Return the first valid date segment, with or without a ``scrape_date=`` partition prefix."""
    pattern = r"(?<![^/])(?:scrape_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})(?![^/])"
    dates = F.transform(
        F.regexp_extract_all(path, F.lit(pattern), 1), lambda s: s.try_cast("date")
    )
    return F.get(F.array_compact(dates), 0)
