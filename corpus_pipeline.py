"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. ``sf_dir`` is the directory containing
``documents``, ``labels`` and ``benchmark``. All stages pass extra columns through and return an
empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.decontamination import drop_contaminated
from blotter.llm.frames import read_table
from blotter.llm.jobs import (
    MAX_COPIES,
    MIX_BUDGET,
    QUALITY_METADATA,
    SHARDS,
    SOURCE_WEIGHTS,
)
from blotter.llm.mixing import plan_mixture, apply_mixture_plan
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.quality import QualityClassifier
from blotter.llm.sharding import assign_shards, write_shards
from blotter.session import build_session
from blotter.sources.folders import Folder
from blotter.sources.scratch import scratch_path, self_contained_step


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    Scores the full text, treating null as empty. Duplicate rows get the same score. If there are
    no labels, all rows are kept.
    """
    labels_df = read_table(spark, sf_dir, "labels")
    return QualityClassifier.fit(docs, labels_df, QUALITY_METADATA).keep(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each group.

    Texts with no words and rows with a null ID are kept. A duplicate ID is kept at most once.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item anywhere in their text.

    Texts with no words are kept. Rows with the same ID, including null, are kept or dropped
    together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words.

    Null counts as a separate source, texts with no words are dropped, and duplicate rows get the
    same number of copies.
    """
    return apply_mixture_plan(
        docs, plan_mixture(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Every row, including duplicates, gets its own slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    If ``work_dir`` is set, results are persisted there, one directory per stage, and a rerun
    resumes after the last completed stage.
    """
    folder = Folder(spark, work_dir or scratch_path(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.exists(f"{name}.done"):
            attempt_dir = f"{name}-{uuid4().hex[:12]}"
            with self_contained_step(spark):
                stage(spark, docs, sf_dir).write.parquet(folder.path(attempt_dir))
            folder.create_text(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(folder.path(folder.read_text(f"{name}.done")))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("shard_dir", help="new folder for the shards")
    parser.add_argument(
        "--work-dir", help="folder in which finished stages are kept for a rerun"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_shards(run(spark, args.data_dir, args.work_dir), args.shard_dir)


if __name__ == "__main__":
    main()
