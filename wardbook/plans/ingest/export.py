"""Export a table as CSV for downstream users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.sampling import sample_rows
from wardbook.sources.csv_files import export_csv
from wardbook.workspace import map_concurrently


def export_with_sample(
    df: DataFrame, key: str, output_dir: str, sample_size: int, seed: int
) -> DataFrame:
    """Write ``full.csv`` and a random ``sample.csv`` to ``output_dir``, overwriting existing files.

    Returns the full export read back from CSV, with ``in_sample`` flagging the sampled rows.
    """

    def export(name: str) -> DataFrame:
        export_df = df if name == "full" else sample_rows(df, sample_size, key, seed)
        return export_csv(export_df, f"{output_dir}/{name}.csv", replace=True)

    full_df, sample_df = map_concurrently(df.sparkSession, export, ["full", "sample"])
    flagged_df = full_df.join(
        sample_df.select(key, F.lit(True).alias("in_sample")), key, "left"
    )
    return flagged_df.fillna(False, ["in_sample"])
