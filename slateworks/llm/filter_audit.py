"""Count each filter's removals under every filter ordering and attribute the total using Shapley values.

Filters are modelled as a cooperative game in which a coalition's value is the number of documents removed by at least
one member. Each step of an ordering is the difference between two coalition values, and a filter's Shapley value is
the difference between two potentials (Hart and Mas-Colell, 1989). No ordering is actually executed: texts are scanned
once, and later stages use one count per ``part`` and coalition. Coalitions are bitmasks with one bit per filter.
"""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.columns import digest, text_or_empty
from slateworks.llm.words import NOT_SPACE
from slateworks.operators.relational import repartition_across_cores
from slateworks.workspace import materialize

COPY_FILTER = "copy"
# Seven filters have 5,040 permutations, which produce 35,280 rows per part.
MAX_FILTERS = 7


def default_filter_rules() -> dict[str, Column]:
    """Return four common rules for dropping low-quality text. Words are whitespace-delimited and case-sensitive."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(NOT_SPACE + "+"), 0)
    n_words = F.size(words).cast("long")
    n_distinct = F.size(F.array_distinct(words)).cast("long")
    n_uppercase = F.octet_length(text).cast("long") - F.octet_length(
        F.regexp_replace(text, "[A-Z]+", "")
    )
    return {
        "short": n_words < 50,
        "repetitive": 100 * n_distinct < 65 * n_words,
        "capitals": 100 * n_uppercase > 5 * F.length(text).cast("long"),
        "symbols": text.rlike("[#$%&*|]"),
    }


def screen_documents(
    documents: DataFrame, rules: Mapping[str, Column], group_col: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` (from ``group_col``) and ``failed``, a struct with one flag per filter.

    The filters are the ``rules``, which evaluate to true on failure, followed by ``copy``, which flags duplicates: rows
    whose text also appears under a smaller id, in any part and regardless of whether that row passes the rules.

    A null text or part is treated as empty, and long texts are not truncated. A rule that evaluates to null passes.
    Rows tied for a text's smallest id are not duplicates. Rows with a null id are excluded from duplicate detection.
    Other columns are ignored, and empty input returns no rows.
    """
    if COPY_FILTER in map(str.lower, rules):
        raise ValueError(f"No rule may be called {COPY_FILTER!r}.")
    failed = F.struct(
        *(rule.eqNullSafe(True).alias(name) for name, rule in rules.items())
    )
    group_key = F.coalesce(F.col(group_col).cast("string"), F.lit(""))
    screened = documents.select(
        "doc_id", group_key, failed, digest(text_or_empty())
    ).toDF("doc_id", "part", "failed", "digest")
    screened = materialize(screened, "screened")
    # Include doc_id in the join key to spread duplicates of a text across tasks and avoid skew.
    originals = screened.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    is_duplicate = F.col("doc_id").isNotNull() & F.col("is_original").isNull()
    joined = screened.join(originals, ["doc_id", "digest"], "left")
    return joined.select(
        "doc_id",
        "part",
        F.col("failed").withField(COPY_FILTER, is_duplicate).alias("failed"),
    )


def count_removals_by_coalition(screened: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate :func:`screen_documents` output by ``part`` into ``documents`` and four arrays indexed by coalition.

    ``removed`` is the coalition's value. ``good`` and ``toxic`` count its removals whose ``quality`` or ``toxic`` label
    is 1, respectively. ``potential`` is scaled by the factorial of the coalition size to keep it an integer. An id with
    multiple labels is good or toxic if any label marks it so; null and missing labels count as neither.
    """
    bitmasks = _filter_bitmasks(screened)
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    failure_mask = sum(
        F.when(F.col("failed")[name], bit).otherwise(0)
        for name, bit in bitmasks.items()
    )
    histogram = (
        screened.select("doc_id", "part", failure_mask.alias("failures"))
        .join(doc_labels, "doc_id", "left")
        .groupBy("part", "failures")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
    )
    buckets = F.collect_list(F.struct("failures", "documents", "good", "toxic"))
    part_histograms = histogram.groupBy("part").agg(
        F.sum("documents").alias("documents"), buckets.alias("cells")
    )
    zero = F.lit(0).cast("long")
    coalitions = F.sequence(F.lit(0), F.lit(sum(bitmasks.values())))

    def count_removals(count_field: str) -> Column:
        def sum_for_coalition(coalition: Column) -> Column:
            failed_buckets = F.filter(
                "cells", lambda bucket: bucket["failures"].bitwiseAND(coalition) > 0
            )
            return F.aggregate(
                failed_buckets, zero, lambda acc, bucket: acc + bucket[count_field]
            )

        return F.transform(coalitions, sum_for_coalition)

    def append_potential(potentials: Column, coalition: Column) -> Column:
        """Append |S|! * P(S), where P(S) = (v(S) + sum of P(S - {i}) for i in S) / |S|.

        Subsets have smaller bitmasks, so their potentials are already computed.
        """
        members = F.filter(
            F.lit(list(bitmasks.values())), lambda bit: coalition.bitwiseAND(bit) > 0
        )
        scaled_value = F.col("removed")[coalition] * F.factorial(
            F.greatest(F.bit_count(coalition) - 1, F.lit(0))
        )
        return F.array_append(
            potentials,
            F.aggregate(
                members,
                scaled_value,
                lambda acc, bit: acc + potentials[coalition - bit],
            ),
        )

    removals = part_histograms.withColumns(
        {
            "removed": count_removals("documents"),
            "good": count_removals("good"),
            "toxic": count_removals("toxic"),
        }
    )
    potential = F.aggregate(coalitions, F.array().cast("array<long>"), append_potential)
    return removals.drop("cells").withColumn("potential", potential)


def audit_filters(screened: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with the step's ``filter`` and these counts:

    ================  ==========================================================================================
    ``kept``          documents remaining after the step
    ``removed``       documents removed by the step, of which ``good_lost`` are good and ``toxic_lost`` toxic
    ``redundant``     documents that fail the filter but were removed by an earlier step
    ``unique_fails``  documents that fail only this filter
    ``shapley``       the filter's ``removed`` summed over all orderings (Shapley value times ordering count)
    ================  ==========================================================================================

    Takes the same inputs as :func:`count_removals_by_coalition`. Every part gets a full set of rows, even if none of
    its documents fail, and duplicate documents are counted individually. Empty input returns no rows.
    """
    bitmasks = _filter_bitmasks(screened)
    full_mask = sum(bitmasks.values())
    orderings = F.transform(
        F.lit([",".join(map(str, order)) for order in permutations(bitmasks.values())]),
        _parse_int_array,
    )
    name_by_bit = F.map_from_arrays(
        F.lit(list(bitmasks.values())), F.lit(list(bitmasks))
    )
    steps = (
        repartition_across_cores(count_removals_by_coalition(screened, labels), "part")
        .withColumn("order", F.explode(orderings))
        .select("*", F.posexplode("order").alias("done", "bit"))
        .withColumn(
            "earlier",
            F.aggregate(
                F.slice("order", 1, F.col("done")), F.lit(0), lambda acc, bit: acc + bit
            ),
        )
    )
    bit, applied_mask, removed, potential = map(
        F.col, ("bit", "earlier", "removed", "potential")
    )

    def get_marginal_count(col_name: str, coalition: Column = applied_mask) -> Column:
        return F.col(col_name)[coalition + bit] - F.col(col_name)[coalition]

    return steps.select(
        "part",
        F.transform("order", lambda filter_bit: name_by_bit[filter_bit]).alias(
            "filter_order"
        ),
        (F.col("done") + 1).alias("step"),
        name_by_bit[bit].alias("filter"),
        (F.col("documents") - removed[applied_mask + bit]).alias("kept"),
        get_marginal_count("removed").alias("removed"),
        (removed[bit] - get_marginal_count("removed")).alias("redundant"),
        get_marginal_count("removed", coalition=full_mask - bit).alias("unique_fails"),
        get_marginal_count("good").alias("good_lost"),
        get_marginal_count("toxic").alias("toxic_lost"),
        (potential[full_mask] - len(bitmasks) * potential[full_mask - bit]).alias(
            "shapley"
        ),
    )


def _parse_int_array(listed: Column) -> Column:
    return F.split(listed, ",").cast("array<int>")


def _filter_bitmasks(screened: DataFrame) -> dict[str, int]:
    names = screened.schema["failed"].dataType.names
    if len(names) > MAX_FILTERS:
        raise ValueError(
            f"The orders of at most {MAX_FILTERS} filters can be listed, not of {len(names)}."
        )
    return {name: 1 << index for index, name in enumerate(names)}
