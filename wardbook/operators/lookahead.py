"""A bucketed date-range join that avoids a per-key Cartesian product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import join_summary


def collect_following_rows(
    events: DataFrame,
    event_date_col: str,
    candidates: DataFrame,
    candidate_date_col: str,
    join_key: str,
    day_offsets: range,
) -> DataFrame:
    """Add an ``ahead`` array of the ``candidates`` dated within ``day_offsets`` after each event.

    ``candidates`` has one distinct row per key and date; exact duplicates are allowed. Its dates
    are bucketed by the width of the offset range, and each bucket is collected together with the
    next. An equi-join to one bucket then covers an event's whole range, so event rows never fan out
    and array size is bounded by the number of days in two buckets. Null keys and dates never match.
    """
    bucket_days = len(day_offsets)
    value_cols = [name for name in candidates.columns if name != join_key]
    bucket_id = F.floor(F.unix_date(candidate_date_col) / bucket_days)
    buckets = (
        candidates.dropna(subset=[join_key, candidate_date_col])
        .withColumn("_block", F.explode(F.array(bucket_id - 1, bucket_id)))
        .groupBy(join_key, "_block")
        .agg(F.collect_set(F.struct(*value_cols)).alias("ahead"))
    )
    in_range = F.filter(
        F.coalesce("ahead", F.array()),
        lambda row: F.datediff(row[candidate_date_col], event_date_col).between(
            day_offsets[0], day_offsets[-1]
        ),
    )
    bucketed_events = events.withColumn(
        "_block", F.floor((F.unix_date(event_date_col) + day_offsets[0]) / bucket_days)
    )
    joined = join_summary(bucketed_events, buckets, [join_key, "_block"], "left")
    return joined.select(*events.columns, in_range.alias("ahead"))
