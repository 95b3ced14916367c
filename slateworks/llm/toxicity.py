"""Clause-level toxicity scoring with a lexicon learned from labelled documents."""

import heapq
import re
from bisect import bisect_right
from dataclasses import dataclass, field
from math import prod
from operator import attrgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.llm.columns import analyse_texts, text_or_empty, with_struct_fields
from slateworks.llm.sampling import bounded_sample
from slateworks.llm.toxic_grammar import (
    END,
    HARM,
    INSULTS,
    QUOTE,
    ROLE_WORDS,
    WORD,
    Attack,
    ClauseWeights,
    Insult,
    build_clause_transducer,
)
from slateworks.llm.words import LETTERS, WordTokenizer
from slateworks.operators.relational import repartition_across_cores, unique_column_name
from slateworks.workspace import materialize, scratch_space

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
WORD_END = "$"

_STEM_LENGTHS = range(3, 9)
_PRIOR_PROBABILITY = 0.2
_PRIOR_COUNT = 5
_MIN_LIFT = 3
_MAX_LENGTH_WEIGHT = 3
_LABEL_NOISE_RATE = 0.05
_LEAK_PROBABILITY = 0.01
_MIN_GAIN = 10
_REFIT_PASSES = 3
_STEMS_AT_ONCE = 128
_PROBABILITY_GRID = np.append(np.arange(1, 20) / 20, 0.99)
_QUOTATION = re.compile(r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»')
_CLAUSE_SCHEMA = "kind string, targeted boolean, negated boolean, reported boolean, weight double, start long, end long"

# The IDs of the examples that contain a stem, and its occurrence count in each.
Postings = tuple[pa.ListScalar, pa.ListScalar]


@dataclass(frozen=True)
class ToxicityModel:
    """Insult lexicon and scoring parameters.

    ``insults`` maps word prefixes, or whole words followed by ``$``, to the probability that an occurrence is abusive.
    Low-weight clauses accumulate according to their frequency per ``typical_length`` characters, which defaults to
    about one sentence before training.
    """

    insults: dict[str, float] = field(
        default_factory=lambda: {
            word + WORD_END: _PRIOR_PROBABILITY for word in INSULTS
        }
    )
    typical_length: float = 60.0
    weights: ClauseWeights = ClauseWeights()


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn an insult lexicon, in any language, from at most ``max_examples`` rows of ``doc_id`` and ``toxic``.

    Fits a noisy-OR model: each occurrence of an insult independently makes a text toxic with some probability. The
    built-in insults are fitted first and regularized towards their prior. Their probabilities stay below
    ``THRESHOLD`` because they have harmless meanings that may not appear in the corpus. Stems are then added greedily
    based on the toxic texts that earlier stems leave unexplained, which avoids learning harmless words from a heavily
    duplicated toxic text. A stem is a candidate if it has at least three more occurrences in toxic examples than in
    clean ones. Ties in gain are broken by longest stem, then alphabetically.

    Null labels and labels without a matching document are ignored. An ID with conflicting labels is treated as toxic,
    and texts are deduplicated to one per ID. Returns the built-in model if there are no examples.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    sampled = texts.join(
        F.broadcast(bounded_sample(doc_labels, max_examples)), "doc_id"
    )
    with scratch_space(documents.sparkSession):
        deduped = (
            repartition_across_cores(sampled, "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        examples = materialize(
            deduped.withColumn("length", F.length("text")), "examples"
        )
        fit = _NoisyOrFit(examples.drop("text").toArrow().sort_by("doc_id"))
        postings_df = materialize(_build_stem_postings(examples), "evidence")
        insults = fit.adopt_built_in(
            _collect_postings(postings_df, list(ToxicityModel().insults))
        )
        while new_insults := _select_next_insults(
            postings_df.filter(~F.col("stem").isin(list(insults))), fit
        ):
            insults |= new_insults
    return ToxicityModel(insults, fit.typical_length)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns ``clauses`` (grammar matches), ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Each clause holds the ``kind``, ``weight`` and ``targeted``, ``negated`` and ``reported`` flags of its
    highest-weight attack, plus ``start`` and ``end`` offsets in code points. A quotation may span clauses, but must
    close on the same line.

    The score is the greater of the maximum clause weight and the probability of abuse in a span of typical length,
    computed from all attacks that are neither negated nor reported. Text length alone therefore neither masks an
    attack nor causes a false positive, and an extra insult never lowers a clause's weight. The highest-weight attack
    is not upweighted in short texts, so a single untargeted word makes a text toxic only if it was learned as a slur.
    A score equal to ``THRESHOLD`` is toxic.

    Null and empty texts score 0, and long texts are not truncated. Duplicate rows get identical results, empty input
    returns no rows, and the result columns overwrite input columns with the same names.
    """
    result_col = unique_column_name(documents, "verdict")
    return with_struct_fields(
        _with_toxicity_result(documents, model, result_col), F.col(result_col)
    ).drop(result_col)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the columns unchanged."""
    result_col = unique_column_name(documents, "verdict")
    return (
        _with_toxicity_result(documents, model, result_col)
        .filter(F.col(result_col)["predicted"] == 0)
        .drop(result_col)
    )


def _with_toxicity_result(
    documents: DataFrame, model: ToxicityModel, output_col: str
) -> DataFrame:
    """Add the toxicity results as a single struct column.

    Only clauses containing an insult or a harm word can match the grammar, so all others are skipped.
    """
    tokenizer = WordTokenizer(LETTERS)
    transducer = build_clause_transducer(model.weights)
    role_by_word = {
        word: role for role, words in ROLE_WORDS.items() for word in words.split()
    }
    non_alpha_words = "|".join(
        regex.escape(word) for word in role_by_word if not word.isalpha()
    )
    token_re = regex.compile(f"{non_alpha_words}|{LETTERS}+")
    clause_re = re.compile(r'[^.!?;\n]+[.!?;]*["”»]?')
    triggers = [*model.insults, *(word + WORD_END for word in ROLE_WORDS[HARM].split())]
    trigger_re = re.compile("|".join(map(re.escape, triggers)))
    stem_lengths = set(map(len, model.insults))

    def to_symbol(word: str) -> object:
        if word in role_by_word or not trigger_re.match(terminated := word + WORD_END):
            return role_by_word.get(word, WORD)
        stems = {terminated, *(terminated[:length] for length in stem_lengths)}
        return Insult(
            1 - prod(sorted(1 - model.insults.get(stem, 0) for stem in stems))
        )

    def find_attacks(clause_text: str, is_quoted: bool) -> list[Attack]:
        symbols = map(
            to_symbol, token_re.findall(clause_text.lower().replace("’", "'"))
        )
        _, output_symbols = transducer.best_path(
            [*([QUOTE] if is_quoted else []), *symbols, END]
        )
        return [symbol for symbol in output_symbols if isinstance(symbol, Attack)]

    def score_text(text: str, trigger_offsets: np.ndarray) -> tuple:
        spans = [match.span() for match in clause_re.finditer(text)]
        clauses = []
        attack_weights = [0.0]
        quote_bounds = [
            offset
            for match in _QUOTATION.finditer(text)
            for offset in (match.start() + 1, match.end())
        ]
        for index in np.unique(
            np.searchsorted([start for start, _ in spans], trigger_offsets, "right") - 1
        ):
            start, end = spans[index]
            if attacks := find_attacks(
                text[start:end], bisect_right(quote_bounds, start) % 2 == 1
            ):
                clauses.append(
                    {
                        **max(attacks, key=attrgetter("weight"))._asdict(),
                        "start": start,
                        "end": end,
                    }
                )
                attack_weights += [
                    attack.weight
                    for attack in attacks
                    if not (attack.negated or attack.reported)
                ]
        (*others, max_weight), length_weight = sorted(attack_weights), _length_weight(
            len(text), model.typical_length
        )
        combined_prob = (
            1
            - (1 - max_weight) ** min(length_weight, 1)
            * prod(1 - w for w in others) ** length_weight
        )
        score = max([combined_prob, *(clause["weight"] for clause in clauses)])
        return score, int(score >= THRESHOLD), clauses

    def score_batch(texts: list[str]) -> list[tuple]:
        tokens = tokenizer(texts)
        is_trigger = np.array(
            [
                trigger_re.match(word.lower() + WORD_END) is not None
                for word in tokens.vocabulary
            ],
            bool,
        )
        trigger_indices = np.flatnonzero(is_trigger[tokens.codes])
        offsets_by_text = np.split(
            tokens.starts[trigger_indices],
            np.searchsorted(trigger_indices, tokens.bounds[1:-1]),
        )
        return [
            (score_text(text, offsets) if len(offsets) else (0.0, 0, []),)
            for text, offsets in zip(texts, offsets_by_text)
        ]

    schema = f"{output_col} struct<score double, predicted int, clauses array<struct<{_CLAUSE_SCHEMA}>>>"
    return analyse_texts(documents, score_batch, schema)


def _length_weight(
    length: int | np.ndarray, typical_length: float
) -> float | np.ndarray:
    """Return the capped factor that normalizes an occurrence count to a text of typical length."""
    return np.minimum(typical_length / np.maximum(length, 1), _MAX_LENGTH_WEIGHT)


def _build_stem_postings(examples: DataFrame) -> DataFrame:
    """Build an inverted index with one row per candidate ``stem``, holding its ``doc_ids`` and occurrence ``counts``.

    The array sizes are bounded by the sample size. Built-in insults are indexed only as whole words.
    """
    word_col = F.explode(F.regexp_extract_all("text", F.lit(LETTERS + "+"), 0)).alias(
        "word"
    )
    tokens = examples.select("doc_id", "toxic", word_col).withColumn(
        "word", F.lower("word")
    )
    terminated = F.concat("word", F.lit(WORD_END))
    is_built_in = F.col("word").isin(INSULTS)
    prefixes = F.array_distinct(
        F.array(
            terminated,
            *(F.substring(terminated, 1, length) for length in _STEM_LENGTHS),
        )
    )
    words = materialize(
        tokens.groupBy("word").agg(
            (2 * F.count_if("toxic") - F.count("*")).alias("lead")
        ),
        "words",
    )
    stems = words.withColumn(
        "stem", F.explode(F.when(is_built_in, F.array(terminated)).otherwise(prefixes))
    )
    stem_flags = stems.groupBy("stem").agg(
        (F.bool_or(is_built_in) | (F.sum("lead") >= _MIN_LIFT)).alias("competes")
    )
    candidates = materialize(
        stems.join(stem_flags.filter("competes"), "stem", "left_semi").drop("lead"),
        "suspects",
    )
    counts = tokens.join(candidates, "word").groupBy("stem", "doc_id").count()
    postings_df = counts.groupBy("stem").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "count"))).alias("uses")
    )
    return postings_df.select(
        "stem",
        F.col("uses.doc_id").alias("doc_ids"),
        F.col("uses.count").alias("counts"),
    )


def _collect_postings(postings_df: DataFrame, stems: list[str]) -> dict[str, Postings]:
    table = postings_df.filter(F.col("stem").isin(stems)).toArrow()
    return {
        stem.as_py(): (doc_ids, counts) for stem, doc_ids, counts in zip(*table.columns)
    }


class _NoisyOrFit:
    """Incremental noisy-OR fit that allows for label noise.

    Tracks, for each example, the probability that none of the insults selected so far makes it toxic.
    """

    def __init__(self, examples: pa.Table) -> None:
        self.doc_ids, self.toxic, lengths = (
            examples[name].to_numpy() for name in ("doc_id", "toxic", "length")
        )
        self.typical_length = (
            float(lengths.mean()) if lengths.any() else ToxicityModel.typical_length
        )
        self.emphasis = _length_weight(lengths, self.typical_length)
        self.log_unexplained = np.full(len(examples), np.log1p(-_LEAK_PROBABILITY))

    def gains(self, uses: Postings) -> np.ndarray:
        """Return the log-likelihood gain from adding a stem at each probability in the grid."""
        indices, weights = self._weighted(uses)
        clean_prob = np.exp(
            self.log_unexplained[indices]
            + np.log1p(-np.append(0, _PROBABILITY_GRID))[:, None] * weights
        )
        clean_label_prob = _LABEL_NOISE_RATE + (1 - _LABEL_NOISE_RATE) * clean_prob
        log_likelihoods = np.log(
            np.where(self.toxic[indices], 1 - clean_label_prob, clean_label_prob)
        ).sum(axis=1)
        return (log_likelihoods[1:] - log_likelihoods[0]).round(6)

    def adopt(self, uses: Postings, log_prior: np.ndarray | float = 0.0) -> float:
        """Add a stem to the fit at its maximum a posteriori probability, and return that probability."""
        probability = float(_PROBABILITY_GRID[(self.gains(uses) + log_prior).argmax()])
        self._explain(uses, np.log1p(-probability))
        return probability

    def adopt_built_in(self, postings_by_stem: dict[str, Postings]) -> dict[str, float]:
        """Fit the probabilities of the built-in insults by coordinate ascent. Unseen insults keep their prior."""
        probabilities = ToxicityModel().insults
        log_prior = _PRIOR_COUNT * (
            _PRIOR_PROBABILITY * np.log(_PROBABILITY_GRID)
            + (1 - _PRIOR_PROBABILITY) * np.log1p(-_PROBABILITY_GRID)
        )
        log_prior[_PROBABILITY_GRID >= THRESHOLD] = -np.inf
        for stem in sorted(postings_by_stem):
            self._explain(postings_by_stem[stem], np.log1p(-probabilities[stem]))
        for stem in sorted(postings_by_stem) * _REFIT_PASSES:
            self._explain(postings_by_stem[stem], -np.log1p(-probabilities[stem]))
            probabilities[stem] = self.adopt(postings_by_stem[stem], log_prior)
        return probabilities

    def _explain(self, uses: Postings, log_clean_prob: float) -> None:
        indices, weights = self._weighted(uses)
        self.log_unexplained[indices] += log_clean_prob * weights

    def _weighted(self, uses: Postings) -> tuple[np.ndarray, np.ndarray]:
        doc_ids, counts = (list_scalar.values.to_numpy() for list_scalar in uses)
        indices = np.searchsorted(self.doc_ids, doc_ids)
        return indices, np.maximum(counts * self.emphasis[indices], 1)


def _select_next_insults(postings_df: DataFrame, fit: _NoisyOrFit) -> dict[str, float]:
    """Add stems by lazy greedy selection until finding the best one would require another Spark job.

    Spark computes the gain of every stem, and only the postings of the top candidates are collected to the driver.
    Gains decrease as stems are added, so a stem's last computed gain is an upper bound, and the gain of the best
    uncollected stem bounds all other uncollected stems.
    """

    @F.arrow_udf("double")
    def best_gain(doc_ids: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(
            [fit.gains(postings).max() for postings in zip(doc_ids, counts)],
            pa.float64(),
        )

    scored = postings_df.select(
        -best_gain("doc_ids", "counts"), -F.length("stem"), "stem"
    ).toDF("loss", "brevity", "stem")
    top_stems = [
        tuple(row)
        for row in scored.orderBy(*scored.columns).take(_STEMS_AT_ONCE + 1)
        if -row.loss >= _MIN_GAIN
    ]
    heap, selected = top_stems[:_STEMS_AT_ONCE], {}
    postings_by_stem = (
        _collect_postings(postings_df, [stem for *_, stem in heap]) if heap else {}
    )
    while (
        heap
        and -heap[0][0] >= _MIN_GAIN
        and all(heap[0] < cutoff for cutoff in top_stems[_STEMS_AT_ONCE:])
    ):
        neg_gain, neg_length, stem = heapq.heappop(heap)
        if (
            gain := fit.gains(postings_by_stem[stem]).max()
        ) >= -neg_gain or not selected:
            selected[stem] = fit.adopt(postings_by_stem[stem])
        else:
            heapq.heappush(heap, (-gain, neg_length, stem))
    return selected
