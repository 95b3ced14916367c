"""Detect credentials with regex patterns and a Markov model that distinguishes long random tokens from identifiers."""

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.columns import analyse_texts, text_or_empty
from slateworks.llm.sampling import bounded_sample
from slateworks.operators.relational import (
    repartition_across_cores,
    union_all,
    unique_column_name,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
HEX_PATTERN = re.compile("[0-9a-f]{24,}")
TOKEN_ALPHABET = string.ascii_letters + string.digits + "+/_-"
MIN_TOKEN_LENGTH = 16
MIN_DISTINCT_CHARACTERS = 7
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
MIN_LOG_RATIO = 10.0
MIN_LOG_RATIO_PER_CHARACTER = 0.5
SAMPLE_DOCUMENTS = 1_000
PLACEHOLDER = "[REDACTED]"
# Common words in source code identifiers, regardless of the corpus language.
CODE_WORDS = """
abstract access account adapter add address admin api application array async attribute auth background base batch
binary block body buffer build button cache callback change channel check class click client close code column command
component config connection context controller copy count create current custom data database debug default delete
device directory display document download element email enable engine entry error event exception execute export
factory field file filter find format frame function generate get global graph group handler header helper home html
http image import index input instance interface item java json key label layout length library limit line link list
load local logger main manager map max memory message method model module name network node number object option order
output package page parameter parse path point policy private process project property provider proxy public query
queue read request resource response result row schema search security select server service session set settings size
source start state status storage stream string system table target task test text thread time type update upload url
user util valid value version view window worker write zone
""".split()

_TOKEN_PATTERN = re.compile(
    rf"(?<![{TOKEN_ALPHABET}])([{TOKEN_ALPHABET}]{{{MIN_TOKEN_LENGTH},}})={{0,2}}"
)
_UUID_PATTERN = re.compile(
    r"(?i)(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
)
_NUM_SYMBOLS = len(TOKEN_ALPHABET) + 1
_BACKOFF_WEIGHT = 20
_NUM_SYNTHETIC_SAMPLES = 4_000
_THREE_WORD_PATTERN = r"(?<![\p{L}\d])[A-Za-z][a-z]*+(?: [a-z]++){2}(?![\p{L}\d])"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each character given the previous two."""

    log_ratios: np.ndarray

    def log_ratio(self, token: str) -> float:
        """Return the log-likelihood ratio in nats for a ``TOKEN_ALPHABET`` token; negative if it looks non-random."""
        symbols = _encode_characters("  " + token)
        return float(self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].sum())

    def finds_random(self, token: str) -> bool:
        """Return whether the token is classified as random.

        Separator lines and padding also differ from identifiers, but have too few distinct characters to qualify.
        """
        threshold = max(MIN_LOG_RATIO, MIN_LOG_RATIO_PER_CHARACTER * len(token))
        return (
            len(set(token)) >= MIN_DISTINCT_CHARACTERS
            and self.log_ratio(token) >= threshold
        )


def build_labelled_samples(
    documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Build training samples (``value``, ``is_random``) for use when no labelled data is available.

    Positive samples are keys matched by the regex patterns in at most ``max_documents`` documents, plus digests in
    common key encodings. Negative samples are words from those documents and ``CODE_WORDS``, formatted as typical
    identifiers and paths, with and without numbers.
    """
    texts = bounded_sample(
        documents.select("doc_id", text_or_empty().alias("text")), max_documents
    )
    matches = repartition_across_cores(texts).select(
        F.regexp_extract_all(
            "text", F.lit(f"{ACCESS_KEY_PATTERN.pattern}|{HEX_PATTERN.pattern}"), 0
        ).alias("keys"),
        F.regexp_extract_all("text", F.lit(_THREE_WORD_PATTERN), 0).alias("phrases"),
    )
    seeds = documents.sparkSession.range(_NUM_SYNTHETIC_SAMPLES)
    sampled_words = (
        F.get(
            F.lit(CODE_WORDS),
            F.pmod(F.hash("id", F.lit(index)), F.lit(len(CODE_WORDS))),
        )
        for index in range(3)
    )
    phrases = matches.select(F.explode("phrases").alias("phrase")).union(
        seeds.select(F.concat_ws(" ", *sampled_words))
    )

    def explode_and_label(df: DataFrame, values: Column, is_random: bool) -> DataFrame:
        return df.select(
            F.explode(values).alias("value"), F.lit(is_random).alias("is_random")
        )

    return union_all(
        [
            explode_and_label(matches, F.col("keys"), True),
            explode_and_label(
                seeds,
                _key_encoding_variants(F.sha2(F.col("id").cast("string"), 256)),
                True,
            ),
            explode_and_label(phrases, _identifier_variants(F.lower("phrase")), False),
        ]
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a second-order Markov model per label, skipping samples with nulls or characters outside ``TOKEN_ALPHABET``.

    Trigrams are counted in Spark, and the alphabet size bounds the number of rows collected to the driver.
    """
    valid_samples = samples.filter(
        F.col("is_random").isNotNull()
        & F.col("value").rlike(rf"\A[{TOKEN_ALPHABET}]+\z")
    )
    trigram = F.explode(
        F.regexp_extract_all(F.concat(F.lit("  "), "value"), F.lit("(?=(...))"), 1)
    )
    trigrams = valid_samples.select(
        F.col("is_random").cast("int").alias("label"), trigram.alias("trigram")
    )
    count_table = trigrams.groupBy("label", "trigram").count().toArrow()
    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    symbols = _encode_characters("".join(count_table["trigram"].to_pylist())).reshape(
        -1, 3
    )
    counts[count_table["label"].to_numpy(), *symbols.T] = count_table[
        "count"
    ].to_numpy()
    return RandomnessModel(
        np.log(
            _estimate_transition_probabilities(counts[1])
            / _estimate_transition_probabilities(counts[0])
        ).astype(np.float32)
    )


def scan_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add ``secret_spans``, an array of ``kind``, ``start`` and ``end`` (code points, end exclusive), sorted by start.

    The three patterns are matched independently, so their spans may overlap; ties follow ``PATTERN_KINDS`` order.
    A token of at least ``MIN_TOKEN_LENGTH`` characters is reported as ``random`` if the model flags it and pattern
    matches do not fully cover it. UUIDs are far more often identifiers than credentials, so they are ignored unless
    they match the assignment pattern.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows get the same result. Empty
    input returns no rows, and an existing ``secret_spans`` column is overwritten.
    """
    schema = "secret_spans array<struct<kind string, start long, end long>>"
    return analyse_texts(
        documents,
        lambda texts: [(_find_secret_spans(text, model),) for text in texts],
        schema,
    )


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans found by :func:`scan_secrets` with ``placeholder``, merging overlaps. Null texts stay null.

    If ``length_column`` exists, it is set to the new text length for redacted rows. Other columns are unchanged.
    """

    def redact(text: str) -> tuple[str | None]:
        segments, cursor = [], 0
        for _, start, end in _find_secret_spans(text, model):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return (placeholder.join([*segments, text[cursor:]]) if segments else None,)

    redacted_column = unique_column_name(documents, "redacted")
    redacted = analyse_texts(
        documents, lambda texts: list(map(redact, texts)), f"{redacted_column} string"
    )
    if length_column in documents.columns:
        length = F.length(redacted_column).cast(
            documents.schema[length_column].dataType
        )
        redacted = redacted.withColumn(length_column, F.coalesce(length, length_column))
    return redacted.withColumn("text", F.coalesce(redacted_column, "text")).drop(
        redacted_column
    )


def _find_secret_spans(text: str, model: RandomnessModel) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_LENGTH
    ]
    spans += [("access", *match.span()) for match in ACCESS_KEY_PATTERN.finditer(text)]
    spans += [("hex", *match.span()) for match in HEX_PATTERN.finditer(text)]
    matched_mask = np.zeros(len(text), bool)
    for _, start, end in spans:
        matched_mask[start:end] = True
    for match in _TOKEN_PATTERN.finditer(text):
        candidate = _UUID_PATTERN.sub("", match[1]) if "-" in match[1] else match[1]
        if (
            len(candidate) >= MIN_TOKEN_LENGTH
            and model.finds_random(candidate)
            and not matched_mask[slice(*match.span(1))].all()
        ):
            spans.append((RANDOM_KIND, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def _encode_characters(characters: str) -> np.ndarray:
    """Encode characters as indices into ``TOKEN_ALPHABET``, with one extra index for the left-padding space."""
    table = bytes.maketrans(f"{TOKEN_ALPHABET} ".encode(), bytes(range(_NUM_SYMBOLS)))
    return np.frombuffer(characters.encode().translate(table), np.uint8)


def _estimate_transition_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate each character's probability given the previous two, backing off to shorter contexts for sparse counts."""
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        probabilities = (counts + _BACKOFF_WEIGHT * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
        )
    # Apply a probability floor so that a single rare character cannot dominate the score.
    return 0.95 * probabilities + 0.05 / _NUM_SYMBOLS


def _key_encoding_variants(hex_digest: Column) -> Column:
    base64 = F.rtrim(F.base64(F.unhex(hex_digest)), F.lit("="))
    url_safe = F.translate(base64, "+/", "-_")
    base62 = F.translate(base64, "+/", "")
    return F.array(
        hex_digest,
        F.upper(hex_digest),
        base64,
        url_safe,
        F.upper(base62),
        F.lower(base62),
    )


def _identifier_variants(phrase: Column) -> Column:
    digits = F.pmod(F.xxhash64(phrase), F.lit(10**16)).cast("string")
    pascal_case = F.translate(F.initcap(phrase), " ", "")
    return F.array(
        F.translate(phrase, " ", ""),
        F.translate(F.upper(phrase), " ", "_"),
        F.concat(F.substring(phrase, 1, 1), F.substr(pascal_case, F.lit(2))),
        F.concat(pascal_case, F.right(digits, F.lit(2))),
        F.concat(F.translate(phrase, " ", "_"), F.lit("_"), F.right(digits, F.lit(4))),
        F.concat(F.right(digits, F.lit(8)), F.lit("-"), F.translate(phrase, " ", "-")),
        F.concat(F.lit("/"), F.translate(phrase, " ", "/")),
    )
