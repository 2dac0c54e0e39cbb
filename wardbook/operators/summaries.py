"""Compute multiple aggregations of the same facts with one scan and one shuffle.

Grouping by all labels at once would barely reduce the row count, and running each aggregation
separately would rescan the facts. Instead, each fact is replicated once per aggregation that
includes it, tagged with that aggregation's index, and keeps only that aggregation's labels. These
rows are partially aggregated before the shuffle. Unlike grouping sets, each aggregation can have
its own filter.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.filesystem import HadoopPath
from wardbook.operators.crosstab import sum_by
from wardbook.workspace import coalesce_if_small

TAG_COLUMN = "summary"


@dataclass(frozen=True)
class SumSpec:
    """Specification for summing ``measures`` by ``labels``, with an optional ``where`` filter.

    Labels and measures are column names or ``struct.field`` paths. A nested field is output under
    its field name.
    """

    labels: Sequence[str]
    measures: Sequence[str]
    where: Column | None = None

    @property
    def columns(self) -> list[str]:
        return [_get_field_name(path) for path in (*self.labels, *self.measures)]


def _get_field_name(path: str) -> str:
    return path.rpartition(".")[2]


def _build_exprs_by_tag(paths_by_tag: Sequence[Sequence[str]]) -> dict[str, str]:
    """Build a SQL CASE expression per column: its value for tags that use it, otherwise null."""
    sources_by_name = defaultdict(lambda: defaultdict(list))
    for tag, paths in enumerate(paths_by_tag):
        for path in paths:
            sources_by_name[_get_field_name(path)][path.replace(".", "`.`")].append(
                str(tag)
            )

    def build_when_clauses(sources: dict[str, list[str]]) -> str:
        clauses = (
            f"WHEN {TAG_COLUMN} IN ({','.join(tags)}) THEN `{source}`"
            for source, tags in sources.items()
        )
        return " ".join(clauses)

    return {
        name: f"CASE {build_when_clauses(sources)} END AS `{name}`"
        for name, sources in sources_by_name.items()
    }


def compute_tagged_sums(facts: DataFrame, specs: Sequence[SumSpec]) -> DataFrame:
    """Compute all ``specs`` in one DataFrame, with the 0-based spec index in ``TAG_COLUMN``."""
    labels = _build_exprs_by_tag([s.labels for s in specs])
    measures = _build_exprs_by_tag([s.measures for s in specs])
    tags = (
        F.lit(tag) if s.where is None else F.when(s.where, tag)
        for tag, s in enumerate(specs)
    )
    exploded = facts.withColumn(TAG_COLUMN, F.explode_outer(F.array(*tags))).filter(
        F.isnotnull(TAG_COLUMN)
    )
    masked = exploded.selectExpr(TAG_COLUMN, *labels.values(), *measures.values())
    return sum_by(masked, [TAG_COLUMN, *labels], list(measures))


def write_summaries(
    facts: DataFrame, specs: Mapping[str, SumSpec], folder: str
) -> dict[str, DataFrame]:
    """Write all summaries under ``folder`` in one job and return a DataFrame per spec.

    Null labels are preserved. A spec that matches no facts yields an empty DataFrame.
    """
    spark = facts.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    tagged = compute_tagged_sums(facts, list(specs.values()))
    tagged.write.parquet(path, partitionBy=TAG_COLUMN)

    def read_summary(tag: int, spec: SumSpec) -> DataFrame:
        partition_dir = HadoopPath(spark, f"{path}/{TAG_COLUMN}={tag}")
        if not partition_dir.exists():
            partition_dir.make_folder()
        schema = StructType([tagged.schema[name] for name in spec.columns])
        return coalesce_if_small(spark.read.schema(schema).parquet(partition_dir.path))

    return {
        name: read_summary(tag, spec) for tag, (name, spec) in enumerate(specs.items())
    }
