"""Progress reports for the user-access review.

Each system category has a folder with one workbook per owner. An owner signs off by editing it, so
a file that is unchanged since it was created is still pending.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.clock import format_to_second
from wardbook.functions.ratios import format_percent
from wardbook.operators.crosstab import sum_by, with_grand_total
from wardbook.operators.ranking import deduplicate_by_key, add_row_numbers

# PENDING sorts before REVIEWED, so ordering by status lists pending files first.
PENDING = "Pending Review"
REVIEWED = "Reviewed"
NO_FILE = "-"

# Files with this base name have no owner.
NON_OWNER_CODE = "M"


def extract_owner_files(listing: DataFrame) -> DataFrame:
    """Return the owners' files with ``category``, ``owner``, ``status`` and ``url`` columns."""
    is_unmodified = format_to_second("created_at") == format_to_second("modified_at")
    files = listing.withColumns(
        {
            "category": F.substring_index("directory", "/", -1),
            "owner": F.left("file_name", F.length("file_name") - len(".xlsx")),
            "url": F.concat(F.lit("https:"), "directory", F.lit("/"), "file_name"),
            "status": F.when(is_unmodified, PENDING).otherwise(REVIEWED),
            "pending": is_unmodified.cast("int"),
        }
    )
    return files.filter(F.col("owner") != NON_OWNER_CODE)


def summary(files: DataFrame, run_date: date) -> DataFrame:
    measures = ["pending", "reviewed", "total"]
    file_counts = files.withColumns(
        {"reviewed": 1 - F.col("pending"), "total": F.lit(1)}
    )
    report = with_grand_total(
        sum_by(file_counts, ["category"], measures), "category", measures
    )
    return report.withColumns(
        {
            "completion": 1 - F.try_divide("pending", "total"),
            "completion_text": format_percent("reviewed", "total"),
            "status_date": F.lit(run_date),
        }
    )


def matrix(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Return the status of every (owner, category) pair. The cross join is intentional."""
    pending_counts = files.groupBy("owner").agg(F.sum("pending").alias("owner_pending"))
    order_by = [F.desc("owner_pending"), "owner"]
    owners = add_row_numbers(pending_counts, order_by, "owner_position", folder=folder)
    deduplicated = deduplicate_by_key(
        files, ["owner", "category"], "status", "file_name", "directory"
    )
    return (
        owners.crossJoin(files.select("category").distinct())
        .join(deduplicated, ["owner", "category"], "left")
        .fillna(NO_FILE, ["status"])
        .select("owner", "category", "status", "url", "owner_pending", "owner_position")
    )


def lists(files: DataFrame, folder: str | None = None) -> DataFrame:
    order_by = ["status", "owner", "file_name", "directory"]
    return add_row_numbers(files, order_by, "position", ["category"], folder).select(
        "category", "position", "owner", "status", "created_at", "modified_at", "url"
    )
