"""Lossless CSV reading and writing for files of any size.

In multiline mode, Spark reads each file in a single task, which is fine for small files. A file
larger than ``spark.sql.files.maxPartitionBytes`` is instead split at record boundaries, which are
found in parallel, and Spark parses the resulting records. A large gzip or bzip2 file is
decompressed by one task, and its records are repartitioned for parallel parsing.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardbook.sources import csv_tasks
from wardbook.sources.schemas import Schema, to_ddl
from wardbook.workspace import estimate_size_bytes, materialize, get_max_partition_bytes

# RFC 4180 quoting, preserving whitespace and line breaks. Null is written as an empty field and
# the empty string as "".
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    # Validate each file's header against the schema, so that misaligned columns raise an error.
    "enforceSchema": False,
    # With the default (an empty string), a quoted "" would also be read as null.
    "nullValue": uuid.uuid4().hex,
    # The default is NUL, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

# Extensions of compressed files, which cannot be read from an arbitrary offset.
_COMPRESSED_EXTENSIONS = {
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
}
# Estimated ratio of decompressed to compressed size. Only used to set the number of tasks.
_COMPRESSION_RATIO = 8
_BINARY_FILE_COLUMNS = ["path", "modificationTime", "length", "content"]


def _get_array_columns(schema: Schema) -> list[str]:
    """Return the string array columns. CSV has no arrays, so they are stored ``|``-delimited."""
    return [name for name, data_type in schema.items() if data_type == "array<string>"]


def _with_initial_quote_state(splits: DataFrame) -> DataFrame:
    """Flag whether each split starts ``inside`` quotes, based on the preceding transitions."""
    file_window = Window.partitionBy("uri").orderBy("start")
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    reset = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("swaps")
    )
    ends_inside = (
        F.zeroifnull(F.last(reset, True).over(file_window)) + F.col("swaps")
    ) % 2 == 1
    return (
        splits.withColumn(
            "swaps", F.count_if(from_outside & ~from_inside).over(file_window)
        )
        .withColumn("ends_inside", ends_inside)
        .select(
            *splits.columns,
            F.lag("ends_inside", 1, False).over(file_window).alias("inside"),
        )
    )


def _read_blocks(splits: DataFrame, names: list[str], num_partitions: int) -> DataFrame:
    read_partition = partial(csv_tasks.read_records, names)
    return splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(csv_tasks.BLOCK_SCHEMA)
    )


def _read_uncompressed_blocks(
    files: DataFrame, names: list[str], size: int, step: int
) -> DataFrame:
    """Read blocks of ``records`` from ``files``, in splits of ``step`` bytes.

    Quote states are materialized so that the boundary scan runs only once.
    """
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))
    num_partitions = size // step + 1
    splits = files.select("uri", "labels", F.explode(start_offsets).alias("start"))
    splits = splits.withColumn("end", F.col("start") + step).repartition(num_partitions)
    schema = from_arrow_schema(csv_tasks.TRANSITION_SCHEMA)
    transitions = splits.mapInArrow(csv_tasks.add_transitions, schema)
    return _read_blocks(
        materialize(_with_initial_quote_state(transitions)), names, num_partitions
    )


def _read_compressed_blocks(
    files: DataFrame, names: list[str], size: int, step: int
) -> DataFrame:
    """Stream each compressed file in one task, then repartition its blocks of ``records``."""
    whole_file_split = {
        "start": F.lit(0),
        "end": F.lit(sys.maxsize),
        "inside": F.lit(False),
    }
    blocks = _read_blocks(files.withColumns(whole_file_split), names, size // step)
    return blocks.repartition(_COMPRESSION_RATIO * size // step, "uri", "block_no")


def _file_extension() -> Column:
    return F.regexp_extract("_metadata.file_name", r"\.([^.]*)$", 1)


def _needs_parallel_read(step: int) -> Column:
    unsupported_extensions = sorted(
        _COMPRESSED_EXTENSIONS - csv_tasks.DECOMPRESSORS.keys()
    )
    return (F.col("_metadata.file_size") > step) & ~_file_extension().isin(
        unsupported_extensions
    )


def _find_large_files(
    df: DataFrame, paths: str | list[str], step: int
) -> tuple[DataFrame, list]:
    """Return the files of ``df`` to read in parallel, and the partition fields.

    The ``labels`` column holds each file's partition values.
    """
    load_files = partial(df.sparkSession.read.load, paths, "binaryFile")
    files = load_files()
    partition_fields = [
        df.schema[name] for name in files.columns if name not in _BINARY_FILE_COLUMNS
    ]
    if partition_fields:
        # Reuse the table's partition types, or type inference would turn ward 007 into 7.
        files = load_files(
            StructType([*files[_BINARY_FILE_COLUMNS].schema, *partition_fields])
        )
    partition_values = F.array(
        *(files[field.name].cast("string") for field in partition_fields)
    )
    large_files = files.where(_needs_parallel_read(step)).select(
        F.col("_metadata.file_path").alias("uri"),
        partition_values.cast("array<string>").alias("labels"),
        _file_extension().isin(*csv_tasks.DECOMPRESSORS).alias("compressed"),
        "length",
    )
    return large_files, partition_fields


def _read(
    spark: SparkSession, paths: str | list[str], schema: Schema, options: dict
) -> DataFrame:
    native_df = spark.read.schema(to_ddl(schema)).options(**options).csv(paths)
    step = get_max_partition_bytes(spark)
    if estimate_size_bytes(native_df) <= step:
        return native_df
    large_files, partition_fields = _find_large_files(native_df, paths, step)
    sizes_by_compression = sorted(
        large_files.groupBy("compressed").sum("length").collect()
    )
    if not sizes_by_compression:
        return native_df
    partition_values = {
        field.name: F.get("labels", i).cast(field.dataType)
        for i, field in enumerate(partition_fields)
    }
    data_schema = {
        name: data_type
        for name, data_type in schema.items()
        if name not in partition_values
    }

    def read_file_group(compressed: bool, size: int) -> DataFrame:
        reader = _read_compressed_blocks if compressed else _read_uncompressed_blocks
        return reader(
            large_files.where(F.col("compressed") == compressed),
            list(data_schema),
            size,
            step,
        )

    blocks = reduce(
        DataFrame.union, (read_file_group(*group) for group in sizes_by_compression)
    )
    records = blocks.select("labels", F.explode("records").alias("record"))
    parse_options = {**_READ_OPTIONS, "header": False, "multiLine": False}
    parsed_row = F.from_csv(
        F.col("record").cast("string"), to_ddl(data_schema), parse_options
    )
    output_columns = (
        partition_values.get(name, F.col("row")[name]).alias(name)
        for name in native_df.columns
    )
    return native_df.where(~_needs_parallel_read(step)).union(
        records.withColumn("row", parsed_row).select(*output_columns)
    )


def read_csv(spark: SparkSession, paths: str | list[str], schema: Schema) -> DataFrame:
    """Read a flat table written by ``write_csv``, preserving every value exactly."""
    return _read(spark, paths, schema, _READ_OPTIONS)


def read_external_csv(
    spark: SparkSession, paths: str | list[str], schema: Schema
) -> DataFrame:
    """Read CSV files written by other tools, which may use CRLF line endings."""
    options = {
        name: value for name, value in _READ_OPTIONS.items() if name != "lineSep"
    }
    array_columns = _get_array_columns(schema)
    df = _read(spark, paths, schema | dict.fromkeys(array_columns, "string"), options)
    return df.withColumns({name: F.split(name, r"\|") for name in array_columns})


def write_csv(
    df: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files with headers to a new directory.

    Set ``replace`` to overwrite the job's own previous output.
    """
    serialized_arrays = {
        name: F.array_join(name, "|", "")
        for name in _get_array_columns(dict(df.dtypes))
    }
    writer = df.withColumns(serialized_arrays).write.options(
        **_DIALECT_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(
        path, mode="overwrite" if replace else "errorifexists"
    )


def export_csv(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as CSV and read it back, so that it is computed only once."""
    write_csv(df, path, replace)
    return read_csv(df.sparkSession, path, dict(df.dtypes))
