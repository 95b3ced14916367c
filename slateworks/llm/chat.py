"""Render conversations as training text with round-trip validation, using only Spark SQL expressions."""

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.operators.ordering import with_row_number
from slateworks.operators.relational import join_salted, with_computed_once
from slateworks.workspace import materialize

VERBATIM, ESCAPE_CONFLICTS, ESCAPE_ALL = range(3)
TURNS_PER_PART = 1024

_PAGE_SIZE = 1024
_TIEBREAK_CHARACTERS = 64


@dataclass(frozen=True)
class ChatTemplate:
    r"""The grammar ``(turn_start role role_end text turn_end)*``, in which no role or text holds a control string.

    ``reserved`` names further control strings, such as a tokenizer's special tokens. A control string is escaped by
    a backslash after its first character, so ``</s>`` becomes ``<\/s>`` and is gone for any tokenizer too.
    Backslashes elsewhere have no meaning, which leaves code and formulas as they are.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(set(self.controls), 2)
        ):
            raise ValueError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, content: Column, level: int) -> Column:
        """Content as it is, with its control strings broken up, or with all that could begin one broken up."""
        if level == VERBATIM:
            return content
        lookahead = (
            rf"(?={self._any_control}|{self._opener}\\)"
            if level == ESCAPE_CONFLICTS
            else ""
        )
        return F.regexp_replace(content, lookahead + self._opener, r"$0\\")

    def unescape(self, content: Column) -> Column:
        """Restore escaped content, regardless of the escape level used."""
        return F.regexp_replace(content, rf"({self._opener})\\", "$1")

    def render(self, turn: Column, level: int) -> Column:
        """Render a turn as a struct of ``markup``, its text's ``start`` and ``end`` offsets, and the escape ``level``."""
        header = F.concat(
            F.lit(self.turn_start),
            self.escape(turn["role"], level),
            F.lit(self.role_end),
        )
        body = self.escape(turn["text"], level)
        return F.struct(
            F.concat(header, body, F.lit(self.turn_end)).alias("markup"),
            F.length(header).alias("start"),
            (F.length(header) + F.length(body)).alias("end"),
            F.lit(level).alias("level"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, or null if it violates the grammar.

        The regex never backtracks, so parsing is unambiguous and runs in linear time.
        """
        content_pattern = (
            rf"((?:[^{self._opener[1:-1]}]++|(?!{self._any_control}){self._opener})*+)"
        )
        turn_pattern = (
            _escape_java_regex(self.turn_start)
            + content_pattern
            + _escape_java_regex(self.role_end)
            + content_pattern
            + _escape_java_regex(self.turn_end)
        )
        turns = F.zip_with(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 1),
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )
        return F.when(formatted.rlike(rf"\A(?:{turn_pattern})*+\z"), turns)

    @property
    def _any_control(self) -> str:
        return "|".join(map(_escape_java_regex, self.controls))

    @property
    def _opener(self) -> str:
        return f"[{_escape_java_regex(''.join(sorted({control[0] for control in self.controls})))}]"


BRACKET_TEMPLATE = ChatTemplate()
CHAT_ML_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", ("<|endoftext|>",)
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Each turn is rendered verbatim, parsed back and compared with its source, and the escape level is raised until they
    match. Returns ``conv_id``, ``part``, ``n_parts``, ``formatted``, ``loss_spans`` (``start`` and ``end`` code point
    offsets of each ``loss_role`` text), ``n_escaped`` (the number of escaped turns) and ``round_trip`` (whether the
    final text parses back to exactly its source).

    Each conversation is split into ``n_parts`` rows, indexed by a zero-based ``part``. A part holds up to
    ``turns_per_part`` consecutive turns, regardless of their numbering, so no task has to hold an unbounded
    conversation in memory. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort last. Ties are broken
    by the first 64 characters of the role, then of the text, then by a hash of both. Duplicate rows are kept as
    separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    source = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    source_turns = _assign_parts(
        turns.select("conv_id", "turn", source.alias("source")), turns_per_part
    )
    rendered = source_turns.select(
        "*", F.inline(F.array(_render_with_fallback(template, F.col("source"))))
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        *_turn_sort_keys().values()
    )
    offset = F.zeroifnull(
        F.sum(F.length("markup")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    turn_struct = F.struct(
        "offset",
        "markup",
        "source",
        F.when(F.col("source.role") == loss_role, span).alias("loss"),
    )
    conversations = (
        rendered.withColumn("offset", offset)
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.count_if(F.col("level") > VERBATIM).alias("n_escaped"),
        )
        .withColumn("formatted", F.array_join("turns.markup", ""))
    )
    return conversations.select(
        "conv_id",
        "part",
        "n_parts",
        "formatted",
        F.array_compact("turns.loss").alias("loss_spans"),
        "n_escaped",
        template.parse(F.col("formatted"))
        .eqNullSafe(F.col("turns.source"))
        .alias("round_trip"),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and return sizes and checksums of its turns and its loss-span text.

    Parts are parsed independently. A SHA-256 hash cannot be derived from per-part hashes, so the plain text of a
    multi-part conversation is collected into one row for hashing. If that row would be too large, rely on
    ``round_trip`` instead.
    """

    def concat_parts(col_name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", col_name)))
        return F.array_join(sorted_parts[col_name], "").alias(col_name)

    is_single_part = F.col("n_parts") == 1
    single_part, multi_part = (
        _parse_formatted_parts(formatted.filter(condition), template)
        for condition in (is_single_part, ~is_single_part)
    )
    reassembled = multi_part.groupBy("conv_id").agg(
        *map(concat_parts, ("lines", "loss")),
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "formatted_chars", "n_escaped")
        ),
        F.every("round_trip").alias("round_trip"),
    )
    return reassembled.unionByName(single_part.drop("part")).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
        "round_trip",
    )


def _turn_sort_keys() -> dict[str, Column]:
    """Return short, non-null sort keys that can range-partition any sequence of turns."""
    return {
        "unnumbered": F.isnull("turn"),
        "number": F.zeroifnull("turn"),
        **{
            f"{name}_start": F.substring(f"source.{name}", 1, _TIEBREAK_CHARACTERS)
            for name in ("role", "text")
        },
        "content": F.md5(F.concat_ws("\n", "source.role", "source.text")),
    }


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns. Row numbers are computed only for multi-part conversations."""
    keyed_turns = turns.withColumn("name", F.to_json(F.array("conv_id")))
    part_counts = keyed_turns.groupBy("name").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    multi_part_counts = materialize(
        part_counts.filter(F.col("n_parts") > 1), "long-conversations"
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if multi_part_counts.isEmpty():
        return turns.withColumns(single_part_cols)
    turns_with_ids = materialize(
        keyed_turns.withColumn("row", F.monotonically_increasing_id()), "turns"
    )
    turns_with_counts = join_salted(
        turns_with_ids, multi_part_counts, "name", ["row"], "left"
    )
    sort_keys = _turn_sort_keys()
    multi_part_turns = materialize(
        turns_with_counts.dropna(subset="n_parts").withColumns(sort_keys), "long-turns"
    )
    numbered_turns = with_row_number(
        multi_part_turns, ["name"], [*sort_keys, "row"], "place"
    )
    turns_with_parts = numbered_turns.select(
        *turns.columns, F.expr(f"place DIV {turns_per_part} AS part"), "n_parts"
    )
    return (
        turns_with_counts.filter(F.isnull("n_parts"))
        .withColumns(single_part_cols)
        .select(*turns_with_parts.columns)
        .union(turns_with_parts)
    )


def _parse_formatted_parts(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse each part's turns into plain-text ``lines`` and extract its loss-span text as ``loss``."""
    text = F.col("formatted")

    def extract_span_text(span: Column) -> Column:
        """Read a span from fixed-size pages, because Spark scans from the start of a string to locate a code point."""
        first_page, last_page = (
            F.floor(span[bound] / _PAGE_SIZE) for bound in ("start", "end")
        )
        page_text = F.array_join(
            F.slice("pages", first_page + 1, last_page - first_page + 1), ""
        )
        return template.unescape(
            F.substring(
                page_text, span["start"] % _PAGE_SIZE + 1, span["end"] - span["start"]
            )
        )

    paged = with_computed_once(
        formatted,
        "pages",
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0),
    )
    parsed = paged.withColumns(
        {
            "turns": template.parse(text),
            "loss": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        "loss",
        F.length(text).cast("long").alias("formatted_chars"),
        "n_escaped",
        "round_trip",
    )


def _render_with_fallback(template: ChatTemplate, source: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips.

    Higher levels are evaluated only when lower ones fail. The final fallback, ``ESCAPE_ALL``, cannot conflict.
    """
    attempts = [
        template.render(source, level) for level in (VERBATIM, ESCAPE_CONFLICTS)
    ]
    validated_attempts = [
        F.when(template.parse(attempt["markup"]) == F.array(source), attempt)
        for attempt in attempts
    ]
    return F.coalesce(*validated_attempts, template.render(source, ESCAPE_ALL))


def _escape_java_regex(text: str) -> str:
    """Escape ``text`` so it matches literally in a Java regex, including inside a character class."""
    return "".join(
        character if character.isalnum() else "\\" + character for character in text
    )
