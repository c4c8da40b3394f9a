"""Pipeline that turns raw documents into training-ready token files.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.

Usage: `spark-submit corpus_pipeline.py --data-dir <tables> --output <folder>`.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlake.llm.columns import filter_preserving_columns
from gridlake.llm.decontamination import drop_contaminated
from gridlake.llm.queries import (
    export_tokens,
    fit_toxicity_on_train_split,
    mix_for_training,
    read_documents,
    read_table,
    store_tokens,
)
from gridlake.llm.resuming import write_once
from gridlake.llm.simhash import drop_near_duplicates
from gridlake.llm.toxicity import drop_toxic
from gridlake.runtime import LoopState, releasing_scratch
from gridlake.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the clause grammar fitted on `labels`."""
    return drop_toxic(docs, fit_toxicity_on_train_split(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with `benchmark`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the domain, language and source weights."""
    return filter_preserving_columns(docs, mix_for_training)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, size and checksum."""
    return export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    state = LoopState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Like `run`, but checkpoint each stage in `output` and return the token file directory.

    Rerunning an interrupted call resumes from the first incomplete stage. Completed stages are
    reused as is, so use a new `output` if the input tables or settings change.
    """

    @releasing_scratch()
    def write_stage(
        stage: Callable[..., DataFrame], docs: DataFrame, path: str
    ) -> None:
        stage(spark, docs, sf_dir).write.parquet(path)

    docs = read_documents(spark, sf_dir)
    *selection_stages, (final_stage_name, _) = STAGES
    for name, stage in selection_stages:
        path = write_once(spark, f"{output}/{name}", partial(write_stage, stage, docs))
        docs = spark.read.schema(docs.schema).parquet(path)
    return write_once(
        spark, f"{output}/{final_stage_name}", partial(store_tokens, docs)
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Build the token files, and print their folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or one to resume"
    )
    options = parser.parse_args(arguments)
    print(build(build_session(), options.data_dir, options.output))


if __name__ == "__main__":
    main()
