"""Cached token counts, stored by content digest and tokenizer version so that each text is tokenized only once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.llm.columns import (
    analyse_texts,
    digest,
    join_lookup_results,
    text_or_empty,
)
from slateworks.llm.tokenizer import BATCH_TEXT_BYTES, Tokenizer
from slateworks.operators.relational import with_computed_once
from slateworks.sources.tables import append_files, read_or_empty
from slateworks.workspace import materialize, scratch_space

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_version string"
MAX_PREFILTER_CELLS = 1 << 21


class TokenCountCache:
    """A Parquet table of token counts keyed by content digest and partitioned by tokenizer version.

    The table is append-only. Concurrent runs may append identical entries, which are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer) -> None:
        self.spark = spark
        self.path = path
        self.tokenizer = tokenizer

    def count_tokens(self, documents: DataFrame) -> DataFrame:
        """Cache any missing token counts, then add the ``n_bytes`` (UTF-8) and ``n_tokens`` columns.

        Both are 0 for null or empty text, and long texts are not truncated. Duplicate rows are preserved. ``doc_id``
        is only used to salt skewed join keys, and may be null or non-unique. Empty input writes nothing and returns
        no rows. Existing columns with the same names are overwritten.
        """
        contents = self._contents(documents)
        digest_counts = materialize(
            contents.groupBy("content_digest").count(), "copies"
        )
        self._encode_absent(contents, digest_counts.drop("count"))
        cached = (
            self._stored()
            .groupBy(F.col("content_digest").alias("key"))
            .agg(F.min("n_tokens").alias("n_tokens"))
        )
        with_sizes = documents.withColumn(
            "n_bytes", F.octet_length(text_or_empty()).cast("long")
        )
        join_key = digest(self._content())
        key_counts = digest_counts.toDF("key", "count")
        return join_lookup_results(
            with_sizes,
            join_key,
            cached,
            lambda row: {"n_tokens": row["n_tokens"]},
            key_counts,
        )

    def add_misses(self, documents: DataFrame) -> int:
        """Tokenize each distinct uncached text, append its token count, and return the number of cache misses.

        Misses are identified from digests alone, and a bitmap prefilter selects their texts during the scan, so
        very little text is shuffled when most of the corpus is already cached.
        """
        contents = self._contents(documents)
        return self._encode_absent(
            contents, contents.select("content_digest").distinct()
        )

    def _encode_absent(self, contents: DataFrame, digests: DataFrame) -> int:
        encode = self.tokenizer.for_tasks(self.spark)
        with scratch_space(self.spark):
            misses = materialize(
                digests.join(self._stored(), "content_digest", "left_anti"), "misses"
            )
            if missing := misses.count():
                candidates = (
                    contents
                    if self._stored().isEmpty()
                    else _sieved(contents, misses, missing)
                )
                deduplicated = candidates.groupBy("content_digest").agg(
                    F.first("text").alias("text")
                )
                token_counts = analyse_texts(
                    deduplicated.join(misses, "content_digest", "left_semi"),
                    lambda texts: [(len(ids),) for ids in encode(texts)],
                    "n_tokens long",
                    BATCH_TEXT_BYTES,
                )
                entries = token_counts.drop("text").withColumn(
                    "tokenizer_version", F.lit(self.tokenizer.version)
                )
                append_files(entries.write.partitionBy("tokenizer_version"), self.path)
        return missing

    def _contents(self, documents: DataFrame) -> DataFrame:
        return documents.select(self._content().alias("text")).withColumn(
            "content_digest", digest(F.col("text"))
        )

    def _content(self) -> Column:
        """Return the text, collapsing whitespace if the tokenizer ignores it. The token count is unaffected."""
        if not self.tokenizer.ignores_spacing:
            return text_or_empty()
        return F.trim(F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))

    def _stored(self) -> DataFrame:
        entries = read_or_empty(self.spark, self.path, CACHE_SCHEMA)
        return entries.filter(F.col("tokenizer_version") == self.tokenizer.version)


def _sieved(contents: DataFrame, misses: DataFrame, missing: int) -> DataFrame:
    """Prefilter ``contents`` to the rows in ``misses``, with no false negatives and about 1% false positives.

    The broadcast bitmap has one 64-bit cell per miss, up to ``MAX_PREFILTER_CELLS``. Beyond that, additional misses
    only raise the false positive rate.
    """
    hash_col = F.xxhash64("content_digest")
    num_cells = min(1 << missing.bit_length(), MAX_PREFILTER_CELLS)
    cell = F.shiftright("code", 6).bitwiseAND(num_cells - 1)
    bit = F.expr("shiftleft(1L, int(code & 63))")
    bitmap = (
        misses.withColumn("code", hash_col)
        .groupBy(cell.alias("cell"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    is_set = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(bit) != 0)
    return (
        with_computed_once(contents, "code", hash_col)
        .join(F.broadcast(bitmap), is_set, "left_semi")
        .drop("code")
    )
