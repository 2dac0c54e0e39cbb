"""Detect boilerplate lines that recur across a corpus, such as headers, footers and legal notices.

Every line of every text is counted, regardless of length, keyed by the 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import jobs, ragged
from wardbook.operators.joins import join_summary
from wardbook.workspace import scratch_folder

MIN_TEXTS = 5

# Broadcast up to this many line hashes (32 MB). Above that, join each text to its own hashes.
MAX_BROADCAST_NOTICES = 4 << 20

_SPARK_HASH_SEED = 42


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(F.xxhash64("text"), F.explode(F.split("text", "\n"))).toDF(
        "digest", "raw"
    )
    size = F.octet_length("raw").alias("size")
    return lines.select("digest", F.xxhash64("raw").alias("line"), size).filter(
        "size > 0"
    )


def find_boilerplate_lines(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Return the hash (``line``) of each line that occurs in many otherwise different texts.

    Near duplicates also share lines, but those make up most of their content. A line is therefore
    boilerplate only if, on average, recurring lines make up less than half of the bytes of each
    text that contains it.
    """
    with scratch_folder(docs.sparkSession, "lines") as scratch_dir:
        lines = jobs.materialize(_lines(docs).distinct(), scratch_dir)
        frequent_lines = (
            lines.groupBy("line")
            .count()
            .filter(F.col("count") >= MIN_TEXTS)
            .hint("merge")
        )
        counted_lines = jobs.materialize(
            join_summary(lines, frequent_lines, ["line"], "left"), scratch_dir
        )
        is_recurring = F.isnotnull("count")
        # Cast to decimal so the average does not depend on summation order.
        recurring_ratio = (
            F.sum(F.when(is_recurring, F.col("size"))) / F.sum("size")
        ).cast("decimal(7, 6)")
        ratio_by_text = (
            counted_lines.groupBy("digest")
            .agg(recurring_ratio.alias("share"))
            .dropna()
            .hint("merge")
        )
        occurrences = join_summary(
            counted_lines.filter(is_recurring), ratio_by_text, ["digest"]
        )
        avg_ratio_by_line = occurrences.groupBy("line").agg(
            F.avg("share").alias("share")
        )
        return jobs.materialize(
            avg_ratio_by_line.filter("share < 0.5").select("line"), folder
        )


def with_boilerplate_lines(
    docs: DataFrame, notices: DataFrame
) -> tuple[DataFrame, Callable[[pa.Array, pa.Array], np.ndarray]]:
    """Return ``docs`` with a ``notices`` column, and a predicate tasks use to detect boilerplate.

    The predicate takes lines, including their trailing newlines, and the ``notices`` column of
    their source rows.
    """
    if notices.count() <= MAX_BROADCAST_NOTICES:
        sorted_hashes = np.sort(notices.toArrow()["line"].to_numpy())
        docs = docs.withColumn("notices", F.lit(None).cast("array<long>"))
    else:
        sorted_hashes = np.empty(0, np.int64)
        occurrences = _lines(docs).join(notices, "line", "left_semi")
        hashes_by_text = occurrences.groupBy("digest").agg(
            F.collect_set("line").alias("notices")
        )
        keyed_docs = docs.withColumn("digest", F.xxhash64("text"))
        docs = join_summary(keyed_docs, hashes_by_text, ["digest"], "left").drop(
            "digest"
        )
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(sorted_hashes)

    def is_boilerplate(lines: pa.Array, row_notices: pa.Array) -> np.ndarray:
        stripped_lines = (line[:-1] for line in lines.to_numpy(zero_copy_only=False))
        digests = (
            xxhash.xxh64_intdigest(line, _SPARK_HASH_SEED) for line in stripped_lines
        )
        hashes = np.fromiter(digests, np.uint64, len(lines)).view(np.int64)
        known_hashes = broadcast_hashes.value
        is_known = np.searchsorted(known_hashes, hashes, "right") > np.searchsorted(
            known_hashes, hashes
        )
        return is_known | ragged.is_in(hashes, row_notices.flatten().to_numpy())

    return docs, is_boilerplate
