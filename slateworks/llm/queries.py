"""Queries that run each operator on a data directory with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.llm.chat import audit_conversations, format_conversations
from slateworks.llm.decontamination import find_contamination
from slateworks.llm.filter_audit import (
    COPY_FILTER,
    audit_filters,
    default_filter_rules,
    screen_documents,
)
from slateworks.llm.language import identify_languages, train_language_model
from slateworks.llm.licenses import scan_licenses
from slateworks.llm.manifest import Manifest
from slateworks.llm.near_duplicates import mark_near_duplicates
from slateworks.llm.packing import SEQUENCE_LENGTH, pack_documents
from slateworks.llm.quality import apply_quality_rules
from slateworks.llm.sampling import held_out
from slateworks.llm.secret_scan import (
    PATTERN_KINDS,
    build_labelled_samples,
    scan_secrets,
    train_randomness_model,
)
from slateworks.llm.token_counts import TokenCountCache
from slateworks.llm.token_files import read_tokenized_documents, write_token_files
from slateworks.llm.tokenizer import (
    BYTE_LEVEL_FILE,
    TOKEN_DTYPE,
    Tokenizer,
    get_tokenizer_path,
)
from slateworks.llm.toxicity import score_toxicity, train_toxicity_model
from slateworks.sources import files
from slateworks.sources.tables import table_path
from slateworks.workspace import new_scratch_path, get_task_slots

_SMALL_TABLE_BYTES = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is small enough to be read by a single task."""
    file_system, path = files.get_fs_and_path(spark, table_path(data_dir, "documents"))
    documents = read_corpus_table(spark, data_dir, "documents")
    task_slots = get_task_slots(spark)
    is_small = file_system.getContentSummary(path).getLength() < _SMALL_TABLE_BYTES
    return documents.repartition(task_slots) if is_small else documents


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strictest ``license``, its ``category``, the highest ``coverage`` and all ``matches``."""
    scanned = scan_licenses(_select_documents(spark, data_dir))
    coverage = F.array_max("licenses.coverage").alias("coverage")
    return scanned.select(
        "doc_id",
        "license",
        "category",
        coverage,
        _format_spans("licenses", "license").alias("matches"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and loss mask, parsed back from its formatted text."""
    return audit_conversations(
        format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and ``spans`` with a model trained without the ``held_out`` documents."""
    documents = _select_documents(spark, data_dir, "lang")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out()))
    )
    spans = _format_spans("lang_spans", "lang").alias("spans")
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", spans
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    return packing_layout(
        pack_documents(_select_documents(spark, data_dir), Tokenizer())
    ).drop("ids")


def packing_layout(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum that a trainer can use to verify their ``ids``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, counts of source boilerplate removed, and ``kept`` flag."""
    return apply_quality_rules(_select_documents(spark, data_dir, "source")).drop(
        "text", "source", "clean_text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its lowest document id."""
    return mark_near_duplicates(_select_documents(spark, data_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of those items' ids."""
    contamination = find_contamination(
        _select_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. Uses a new, empty cache if no ``cache_path`` is given."""
    cache = TokenCountCache(
        spark, cache_path or new_scratch_path(spark, "token-counts"), Tokenizer()
    )
    counts = cache.count_tokens(_select_documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts and a digest of the regex matches, plus all ``spans``."""
    documents = _select_documents(spark, data_dir)
    scanned = scan_secrets(
        documents, train_randomness_model(build_labelled_samples(documents))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans("secret_spans", "kind").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the ``held_out`` documents."""
    documents = _select_documents(spark, data_dir)
    model = train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = score_toxicity(documents, model).withColumn(
        "n_clauses", F.size("clauses").cast("long")
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "n_clauses"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source at each step of every ordering of five filters, and the share attributed to each.

    Orderings are encoded as letters: A for short texts, B repetition, C uppercase, D symbols and E duplicates.
    """
    rules = default_filter_rules()
    labels = read_corpus_table(spark, data_dir, "labels")
    audit = audit_filters(
        screen_documents(_select_documents(spark, data_dir, "source"), rules), labels
    )
    filter_codes = F.map_from_arrays(F.lit([*rules, COPY_FILTER]), F.lit(list("ABCDE")))
    encoded_order = F.array_join(
        F.transform("filter_order", lambda name: filter_codes[name]), ""
    )
    return audit.withColumn("filter_order", encoded_order).drop("filter")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset manifest and verify each document against it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return proof_digests(
        Manifest.write(documents, new_scratch_path(spark, "manifest")).verify(documents)
    )


def proof_digests(verified: DataFrame) -> DataFrame:
    """Replace each verified row's Merkle proof with its SHA-256 digest to keep the output small."""
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    proof_digest = F.sha2(siblings, 256).alias("proof_sha256")
    return verified.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Arrow files, read them back and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-files")
    tokenizer = Tokenizer(get_tokenizer_path(BYTE_LEVEL_FILE))
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, tokenizer)
    n_tokens = F.expr(f"octet_length(ids) DIV {TOKEN_DTYPE.itemsize}").alias("n_tokens")
    return read_tokenized_documents(spark, path).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def _select_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *more)


def _format_spans(spans: Column | str, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
