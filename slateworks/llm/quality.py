"""Quality rules for within-document repetition and per-host boilerplate lines, implemented entirely in Spark SQL."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.columns import (
    join_lookup_results,
    row_key,
    text_or_empty,
    with_struct_fields,
)
from slateworks.llm.words import NOT_SPACE
from slateworks.operators.relational import join_broadcast_or_salted, join_aggregate
from slateworks.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and boilerplate removal.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated n-grams.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's documents. For
    small hosts, it also qualifies if it appears in more than ``max_line_percent`` of them and in at least
    ``min_line_documents``. A document is ``depleted`` if over ``max_removed_percent`` of its words were boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 20
    max_line_percent: int = 5
    min_line_documents: int = 5
    max_removed_percent: int = 50


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate lines and flag documents that fail the quality rules.

    Adds the metrics from :func:`measure_texts`, ``base_failed``, ``n_removed_lines``, ``n_removed_words``,
    ``depleted``, ``kept`` (neither failed nor depleted) and ``clean_text``. Lines are counted by hash, and text is
    shuffled only if the caller selects it and the removals table is too large to broadcast.

    Null and empty texts have no words and fail; long texts are not truncated. Null hosts are treated as one host.
    Rows with the same id, host and text count as one document and get the same result. Lines exactly at a maximum
    are retained. Empty input returns no rows, and output columns overwrite input columns of the same name.
    """
    key = row_key(F.col(host_column))
    removals = materialize(
        _find_boilerplate_lines(documents, key, F.xxhash64(host_column), rules),
        "removals",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    def build_result_columns(removal: Column) -> dict[str, Column]:
        n_removed_words = F.zeroifnull(removal["n_words"])
        depleted = 100 * n_removed_words > rules.max_removed_percent * n_words
        return {
            "base_failed": base_failed,
            "n_removed_lines": F.zeroifnull(F.array_size(removal["lines"])).cast(
                "long"
            ),
            "n_removed_words": n_removed_words,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
            "clean_text": F.when(removal.isNull(), F.col("text")).otherwise(
                _remove_lines(removal["lines"])
            ),
        }

    return join_lookup_results(
        measure_texts(documents), key, removals, build_result_columns
    )


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add five text metrics, with words delimited by ASCII whitespace.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in any word trigram that occurs more than once).
    """
    non_blank_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(NOT_SPACE)
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _evaluate_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(
        documents,
        _evaluate_once(
            F.regexp_extract_all(text_or_empty(), F.lit(NOT_SPACE + "+"), 0),
            compute_metrics,
        ),
    )


def normalise_line(line: Column) -> Column:
    """Lowercase and trim a line, collapse whitespace, and replace numbers with 0 to ignore dates and counters."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), r"\s(?:\s+|(?<! ))", " "), "[0-9]+", "0"
        )
    )


def _find_boilerplate_lines(
    documents: DataFrame, key: Column, host: Column, rules: QualityRules
) -> DataFrame:
    """Return the boilerplate line numbers (``lines``) and their total ``n_words`` per affected document ``key``."""
    keyed = documents.select(
        key.alias("key"), host.alias("host"), text_or_empty().alias("text")
    )
    exploded = keyed.select(
        "key", "host", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    line = F.col("line")
    n_words = F.when(line == "", 0).otherwise(
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    )
    normalised = exploded.withColumn("line", normalise_line(line))
    lines = materialize(
        normalised.withColumns({"line": F.xxhash64(line), "n_words": n_words}), "lines"
    )

    host_sizes = (
        lines.filter(F.col("number") == 0)
        .groupBy("host")
        .agg(F.count_distinct("key").alias("host_size"))
    )
    counts = (
        lines.filter(F.col("n_words") > 0)
        .groupBy("host", "line")
        .agg(F.count_distinct("key").alias("documents"))
    )
    doc_freq = F.col("documents")
    candidates = counts.filter(
        doc_freq >= min(rules.min_line_documents, rules.max_line_documents + 1)
    )
    exceeds_percent = (doc_freq >= rules.min_line_documents) & (
        100 * doc_freq > rules.max_line_percent * F.col("host_size")
    )
    boilerplate = join_aggregate(candidates, host_sizes, "host").filter(
        (doc_freq > rules.max_line_documents) | exceeds_percent
    )

    boilerplate_keys = materialize(
        boilerplate.select("host", "line").hint("rebalance"), "boilerplate"
    )
    removed = join_broadcast_or_salted(
        lines, boilerplate_keys, ["host", "line"], "left_semi", row_id=["key", "number"]
    )
    removed = removed.select("key", "number", "n_words").distinct()
    return removed.groupBy("key").agg(
        F.collect_list("number").alias("lines"), F.sum("n_words").alias("n_words")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return _evaluate_once(F.split(text_or_empty(), "\n"), join_remaining_lines)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorting makes duplicates adjacent, in O(n log n) and without a shuffle."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(ngrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda index: ngrams[index]["words"] == ngrams[index - 1]["words"]
        )

        def get_word_positions(index: Column) -> Column:
            starts = ngrams[index - 1]["start"], ngrams[index]["start"]
            return F.array(
                *(start + offset for start in starts for offset in range(REPEAT_WINDOW))
            )

        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return _evaluate_once(
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram
            )
        ),
        count_covered_words,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``value`` evaluated once per row. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), func)[0]
