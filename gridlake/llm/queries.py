"""Queries that run the corpus operators on full tables with production settings.

Tables are stored at `<data_dir>/<table>.parquet`: `documents` (doc_id, text, lang, source),
`labels` (doc_id, toxic), `benchmark` (item_id, text) and `conversations` (conv_id, turn, role,
text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.columns import is_in_fold, unique_column_name
from gridlake.llm.decontamination import find_contamination
from gridlake.llm.language import fit_languages, identify_languages
from gridlake.llm.license_notices import BASE_NOTICES, NOTICES
from gridlake.llm.licenses import scan_licenses
from gridlake.llm.lines import drop_common_lines
from gridlake.llm.mixing import mix_sources, lookup_weight
from gridlake.llm.quality import apply_quality_rules
from gridlake.llm.quality_floors import fit_floors
from gridlake.llm.simhash import near_duplicate_groups
from gridlake.llm.token_files import read_token_files, write_token_files
from gridlake.llm.toxicity import ToxicityModel, score_toxicity
from gridlake.llm.toxicity_training import fit_toxicity
from gridlake.runtime import new_work_folder
from gridlake.sources.inputs import repartition_small_input

TOKENIZER_FILE = "byte_bpe_50k.json"

# Training mixture settings. Unlisted sources count as web text, and sources are weighted equally.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05
MAX_EPOCHS = 3
MIXTURE_SEED = 42


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs for parallel text processing."""
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of base notice matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_indices = [NOTICES.index(notice) for notice in BASE_NOTICES]
    base_matches = F.filter("matches", lambda match: match["notice"].isin(base_indices))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and a hash of the matched item IDs."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def fit_toxicity_on_train_split(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs`, holding out one of five label folds."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels_df.filter(~_is_toxicity_holdout()))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, fit_toxicity_on_train_split(docs, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def store_tokens(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> None:
    """Write `docs` as token files to the new `folder`.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(docs, folder, tokenizer_file)


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to the shared work folder, read them back and summarize each document."""
    folder = new_work_folder(docs.sparkSession, "tokens")
    store_tokens(docs, folder, tokenizer_dir)
    tokens_df = read_token_files(docs.sparkSession, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to token files and report each document's offset, length and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's dropped boilerplate line count and a hash of the remaining text."""
    return drop_common_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    is_holdout = is_in_fold(2, folds=4)
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_holdout)))
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "family"
    )


def domain_of_source() -> Column:
    """Return a column expression that maps a document's `source` to its domain."""
    cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def mix_for_training(docs: DataFrame) -> DataFrame:
    """Resample `docs` by domain, language and source weights, targeting the same token count."""
    domain_col = unique_column_name(docs, "domain")
    level_weights = {
        domain_col: lookup_weight(domain_col, DOMAIN_WEIGHTS),
        "lang": lookup_weight("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        "source": F.lit(1.0),
    }
    with_domain_df = docs.withColumn(domain_col, domain_of_source())
    return mix_sources(
        with_domain_df, level_weights, max_epochs=MAX_EPOCHS, seed=MIXTURE_SEED
    ).drop(domain_col)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    return mix_for_training(read_documents(spark, data_dir)).select(
        "doc_id",
        "epoch",
        domain_of_source().alias("domain"),
        "lang",
        "source",
        "n_tokens",
        "draw",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, filter result and rejection reason, if any."""
    docs = read_documents(spark, data_dir)
    return apply_quality_rules(docs, fit_floors(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
        "reason",
    )


def _is_toxicity_holdout() -> Column:
    return is_in_fold(0, folds=5)
