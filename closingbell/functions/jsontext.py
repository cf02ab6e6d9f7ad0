"""Checks on landed JSON response bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(body: Column) -> Column:
    """True when the text is one complete JSON object.

    `from_json` turns truncated or non-JSON text into a struct of nulls, which
    looks like an empty object; `json_object_keys` is null for anything but a
    complete object, so it separates the two. Null text gives false.
    """
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def json_text(value: Column) -> Column:
    """The text of a JSON string read as a variant; null for other JSON types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
