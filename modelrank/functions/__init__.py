"""Column expressions shared by the operators; each returns a ``pyspark.sql.Column``."""

from modelrank.functions.fields import field, int_or_null, split_fields, strip_quotes
from modelrank.functions.hashing import hash_bucket, row_hash_bucket
from modelrank.functions.timefns import (
    epoch_seconds,
    half_hour_bucket,
    hour_bucket,
    hour_of_day,
    utc_date,
    weekday,
)

__all__ = [
    "field", "int_or_null", "split_fields", "strip_quotes",
    "hash_bucket", "row_hash_bucket",
    "epoch_seconds", "half_hour_bucket", "hour_bucket", "hour_of_day", "utc_date", "weekday",
]
