"""Five-stage pipeline from raw documents to packed training sequences. Each stage consumes the previous one's output.

Every stage takes a session, the documents and the data directory. All but the last preserve the input columns,
regardless of their names. Null text is treated as empty, long text is not truncated, ids may be null or duplicated,
and empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from slateworks.llm.decontamination import drop_contaminated
from slateworks.llm.near_duplicates import drop_near_duplicates
from slateworks.llm.packing import assemble_sequences, pack_documents
from slateworks.llm.queries import packing_layout, read_corpus_table, read_documents
from slateworks.llm.sampling import held_out
from slateworks.llm.secret_scan import (
    build_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from slateworks.llm.tokenizer import Tokenizer
from slateworks.llm.toxicity import drop_toxic, train_toxicity_model
from slateworks.session import build_session
from slateworks.workspace import materialize, scratch_space

# The stages share executors, whose JVM heaps reach their maximum by the last stage, leaving little memory for Python.
BATCH_BYTES = 2 << 20
WORD_CACHE_BYTES = 8 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Limit Arrow batches to ``BATCH_BYTES``. Results are evaluated lazily, so only ``run`` restores the setting."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon learned from the training split of the labels."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_corpus_table(spark, sf_dir, "documents"), train_labels
        ),
    )


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each cluster."""
    return drop_near_duplicates(docs)


@in_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@in_small_batches
def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for redacted text. No rows are dropped."""
    return redact_secrets(
        docs,
        train_randomness_model(build_labelled_samples(docs)),
        length_column="n_chars",
    )


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 2,048-token sequence."""
    return packing_layout(
        pack_documents(docs, Tokenizer(remembered_bytes=WORD_CACHE_BYTES))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    original_batch_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    try:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, original_batch_bytes)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write a data directory's training sequences to a new directory and clean up the intermediate tables."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--out", required=True, help="where the sequences are written")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with scratch_space(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
