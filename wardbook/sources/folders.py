"""List, restore and read folders of delivered files.

A set of files is a DataFrame with one row per file, which holds either its ``uri`` or its
``content``. Jobs filter the listing before reading, so extracts that have already been loaded add
no read cost.
"""

from __future__ import annotations

import json
import uuid
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardbook.filesystem import HadoopPath
from wardbook.operators.crosstab import create_placeholder_row
from wardbook.sources import file_tasks
from wardbook.sources.file_tasks import TextFormat
from wardbook.workspace import map_concurrently, new_work_path, get_parallelism

_LISTING_SPARK_SCHEMA = from_arrow_schema(file_tasks.LISTING_SCHEMA)


def _list_mounted_files(root: HadoopPath, depth: int) -> DataFrame:
    """List a mounted folder on the executors, streaming each level's folders in parallel."""
    root_entry = [F.lit(""), F.lit(root.uri), F.lit(root.exists())]
    listing = (
        create_placeholder_row(root.spark)
        .select(*root_entry)
        .toDF(*_LISTING_SPARK_SCHEMA.names)
        .where("is_folder")
    )
    for level in range(depth + 1):
        partitioned = (
            listing.repartition(get_parallelism(root.spark)) if level else listing
        )
        listing = partitioned.mapInArrow(
            file_tasks.open_mounted_folders, _LISTING_SPARK_SCHEMA
        )
    return listing


def _list_remote_files(root: HadoopPath, depth: int) -> DataFrame:
    """List remote folders concurrently, writing each page directly to the work folder.

    Uses the session's connectors because they paginate; a task could only fetch a listing in full.
    """
    pages_path = HadoopPath(root.spark, new_work_path(root.spark, "listing"))
    pages_path.make_folder()

    def write_listing_and_get_subfolders(folder: dict) -> list[dict]:
        folder_path = root / folder["file_name"]
        subfolders = []
        for page in file_tasks.iter_listing_pages(folder, folder_path.entries()):
            (pages_path / f"{uuid.uuid4().hex}.json").create_text(
                "\n".join(map(json.dumps, page))
            )
            subfolders += [entry for entry in page if entry["is_folder"]]
        return subfolders

    folders = [{"file_name": "", "uri": root.uri}] if root.exists() else []
    for _ in range(depth + 1):
        folders = chain.from_iterable(
            map_concurrently(root.spark, write_listing_and_get_subfolders, folders)
        )
    return root.spark.read.json(pages_path.path, _LISTING_SPARK_SCHEMA)


def list_files(
    spark: SparkSession, folder: str, missing_ok: bool = False, depth: int = 0
) -> DataFrame:
    """List each file's ``file_name`` (also its ``delivery_id``) and ``uri`` without opening it.

    A single folder can only be listed sequentially, so a large inbox is best partitioned, for
    example by day. Files up to ``depth`` levels of subfolders deep are included, named by their
    path relative to ``folder``. The full listing is never held in memory.

    Names that start with a dot are treated as incomplete uploads and skipped. Spark's own listing
    is not used because it also hides empty files, which must be reported as broken.
    """
    root = HadoopPath(spark, folder)
    if not missing_ok and not root.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    list_entries = (
        _list_mounted_files if root.uri.startswith("file:") else _list_remote_files
    )
    files = list_entries(root, depth).where(~F.col("is_folder"))
    return files.select("file_name", "uri", F.col("file_name").alias("delivery_id"))


def restore_files(archive: DataFrame, folder: str) -> DataFrame:
    """Restore the deliveries in an archive table to a new folder, to be loaded as files.

    Returns the archive's rows with a ``uri`` in place of ``content``. Files are named by their
    ``delivery_id``, because file names repeat across runs, and are hash-partitioned into
    subfolders so that none grows too large to list.
    """
    spark = archive.sparkSession
    root = F.lit(HadoopPath(spark, folder).uri)
    num_subfolders = get_parallelism(spark)
    uri = F.concat_ws(
        "/",
        root,
        F.pmod(F.xxhash64("delivery_id"), F.lit(num_subfolders)),
        "delivery_id",
    )
    files = archive.select(uri.alias("uri"), "content")
    files.mapInArrow(file_tasks.write_files, "uri string").write.save(
        format="noop", mode="append"
    )

    delivery_id = (
        F.substring_index("file_name", "/", -1).cast("bigint").alias("delivery_id")
    )
    uris = list_files(spark, folder, missing_ok=True, depth=1).select(
        delivery_id, "uri"
    )
    missing_file_error = F.raise_error(
        f"files were lost in {folder}; do all executors share it?"
    )
    restored = archive.drop("content").join(uris, "delivery_id", "left")
    return restored.withColumn("uri", F.coalesce("uri", missing_file_error))


def read_line_blocks(files: DataFrame, text_format: TextFormat) -> DataFrame:
    """Read files into blocks of consecutive ``lines``, preserving the files' other columns.

    Only LF and CRLF end lines, and line numbers are 1-based. Every block has its ``first_line_no``
    and the file's header; ``last_line_no`` is set in the file's last block. A file must be
    decompressed by a single task, but it is streamed, and its blocks are then repartitioned across
    the cluster for parsing.
    """
    source = "uri" if "uri" in files.columns else "content"
    if source == "uri":
        # A listing is tiny compared to its files, so Spark would give it too few partitions.
        files = files.repartition(get_parallelism(files.sparkSession), "uri")
    schema = StructType(
        [*files.drop(source).schema, *from_arrow_schema(file_tasks.BLOCK_SCHEMA)]
    )
    blocks = files.mapInArrow(
        partial(file_tasks.read_blocks, text_format, source), schema
    )
    return blocks.repartition("delivery_id", "first_line_no")
