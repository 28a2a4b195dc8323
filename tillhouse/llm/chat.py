"""Chat formatting: render turns of typed content parts as one training text with a loss mask and attachments.

Each turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. The content is the turn's parts in order, with
text inlined and a placeholder such as ``<|image|>`` for each attachment. Every control token starts with ``<|``,
which is escaped as ``<\\|`` in text, so text cannot inject a control token and round-trips exactly. Offsets are in
UTF-8 bytes, matching byte-level tokenizers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tillhouse.llm.columns import eval_once, null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_ROLE_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given type with all ``PART_FIELDS``. Omitted fields are null."""
    fields["type"] = lit(kind)
    return struct(
        *(
            lit(fields.get(name)).cast(ddl).alias(name)
            for name, ddl in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape control tokens by adding a backslash between any ``<`` and ``|`` separated by zero or more backslashes."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _make_piece(kind: str, text: Column, part: Column, tokens: Column) -> Column:
    fields = {
        "type": lit(kind),
        "text": text,
        "uri": part["uri"],
        "tokens": tokens.cast("long"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _is_text(part: Column) -> Column:
    return coalesce(part["type"], lit("text")) == "text"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes the number of tokens the model expands it to.

    Override a method to support another model. Null or invalid sizes fall back to ``default_pixels``, one second
    or one page. Parts with a null type are treated as text, and parts with an unknown type as documents.
    """

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's ``type``, rendered ``text``, ``uri`` and ``tokens`` count."""
        return (
            when(_is_text(part), self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text. The token count is 0 because text tokens are counted by the tokenizer."""
        return _make_piece("text", escape(null_to_empty(part["text"])), part, lit(0))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per full or partial patch."""
        dimensions = (
            self._size(part[dim], self.default_pixels) for dim in ("width", "height")
        )
        patch_cols, patch_rows = (
            ceil(pixels / self.patch_pixels) for pixels in dimensions
        )
        return _make_piece("image", lit("<|image|>"), part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with a token count proportional to its duration."""
        tokens = ceil(self._size(part["seconds"], 1) * self.tokens_per_second)
        return _make_piece("audio", lit("<|audio|>"), part, tokens)

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a token count proportional to its page count."""
        return _make_piece(
            "document",
            lit("<|document|>"),
            part,
            self._size(part["pages"], 1) * self.tokens_per_page,
        )

    @staticmethod
    def _size(value: Column, default: int) -> Column:
        return when((value > 0) & (value < 1 << 31), value.cast("double")).otherwise(
            default
        )


def _merge_adjacent_texts(parts: Column) -> Column:
    """Merge adjacent text parts so that a control token split across two of them is still escaped."""

    def merge_part(acc: Column, part: Column) -> Column:
        last = get(acc, size(acc) - 1)
        merged_part = last.withField("text", concat_ws("", last["text"], part["text"]))
        merged_parts = array_append(F.slice(acc, 1, size(acc) - 1), merged_part)
        should_merge = last.isNotNull() & _is_text(last) & _is_text(part)
        return when(should_merge, merged_parts).otherwise(array_append(acc, part))

    non_null_parts = coalesce(array_compact(parts), array())
    return eval_once(
        non_null_parts, lambda arr: aggregate(arr, F.slice(arr, 1, 0), merge_part)
    )


def _with_offsets(pieces: Column, base_offset: Column) -> Column:
    """Replace each piece's ``text`` with its ``start`` offset and ``length`` in the output, in bytes."""
    starts = aggregate(
        pieces,
        array(base_offset),
        lambda acc, piece: array_append(
            acc, element_at(acc, -1) + octet_length(piece["text"])
        ),
    )

    def build_spans(starts: Column) -> Column:
        def to_span(piece: Column, index: Column) -> Column:
            length = octet_length(piece["text"])
            return (
                piece.withField("start", starts[index])
                .withField("length", length)
                .dropFields("text")
            )

        return transform(pieces, to_span)

    return eval_once(starts, build_spans)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Aggregate rows of ``turn`` number, ``role`` and ``parts`` (see :func:`content_part`) into one per ``conv_id``.

    The output has ``n_turns``, the formatted ``text``, ``loss_spans`` covering text from ``trained_roles``,
    ``attachments`` in placeholder order, and their total ``attachment_tokens``. Each row is built in a single task,
    so for unbounded conversations set ``turns_per_row`` to split them by turn number into one row per ``segment``.

    Null roles, texts and parts are treated as empty, and null ``conv_id`` values form one group. Null turn numbers
    sort last, ties are broken by role and content, and duplicate rows are kept as separate turns. Nothing is
    truncated. Empty input returns no rows, and other columns are dropped.
    """
    role = null_to_empty("role")
    for raw, escaped in _ROLE_ESCAPES:
        role = replace(role, lit(raw), lit(escaped))
    segment = (
        call_function("div", col("turn"), lit(turns_per_row))
        if turns_per_row
        else lit(0)
    )
    rendered_df = turns.select(
        "conv_id",
        segment.cast("long").alias("segment"),
        "turn",
        col("role").isin(list(trained_roles)).alias("trained"),
        concat(lit(TURN_START), role, lit("\n")).alias("opening"),
        transform(_merge_adjacent_texts(col("parts")), visitor.visit).alias("pieces"),
    )

    text = concat("opening", concat_ws("", "pieces.text"), lit(TURN_END))
    window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "opening", "pieces"
    )
    start = F.sum(octet_length(text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - octet_length(text)
    offsets_df = rendered_df.withColumn("start", start)
    offsets_df = offsets_df.withColumn(
        "spans", _with_offsets(col("pieces"), col("start") + octet_length("opening"))
    )
    loss_spans = F.filter(
        "spans",
        lambda span: col("trained") & (span["type"] == "text") & (span["length"] > 0),
    )
    turn = struct(
        "start",
        text.alias("text"),
        transform(
            loss_spans, lambda span: span.dropFields("type", "uri", "tokens")
        ).alias("loss_spans"),
        F.filter("spans", lambda span: span["type"] != "text").alias("attachments"),
    )
    attachments = flatten("turns.attachments")
    return (
        offsets_df.groupBy("conv_id", "segment")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            size("turns").cast("long").alias("n_turns"),
            concat_ws("", "turns.text").alias("text"),
            flatten("turns.loss_spans").alias("loss_spans"),
            attachments.alias("attachments"),
            aggregate(
                attachments["tokens"], lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("attachment_tokens"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn. Placeholders are left in place."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = substr(header, lit(len(TURN_START) + 1))
        for raw, escaped in reversed(_ROLE_ESCAPES):
            role = replace(role, lit(escaped), lit(raw))
        return struct(
            role.alias("role"),
            unescape(substr(turn, F.length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_span_text(spans: Column, text: Column) -> Column:
    """Extract each span from the formatted text, unescape it, and concatenate the results without a separator."""

    def concat_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substr(
                    text_bytes, (span["start"] + 1).cast("int"), span["length"]
                ).cast("string")
            )

        return concat_ws("", transform(spans, extract_span))

    return eval_once(text.cast("binary"), concat_spans)


def audit_formatting(formatted_df: DataFrame) -> DataFrame:
    """Compute digests of the parsed turns and loss span text, for a round-trip check against the input turns."""
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(col("text")).alias("turns"),
        extract_span_text(col("loss_spans"), col("text")).alias("learnt"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
