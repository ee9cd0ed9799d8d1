"""Apply a chat template to multimodal conversations and compute training loss masks, entirely in Spark SQL.

Each turn is rendered as ``<|turn|>role<|body|>parts<|end|>`` with its parts on separate lines, and each conversation
is wrapped in ``<s>`` and ``</s>``. Text that a model could mistake for a special token is escaped with a backslash
after its first character. Text that already looks escaped gets an extra backslash, so escaping is always reversible.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
BEGIN, FINISH = "<s>", "</s>"
TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>"
TRAINED_ROLE = "assistant"
# Lookahead for the text after "<" or "[" in a special token of this or another common chat template.
_CONTROL_SUFFIX_PATTERN = r"(?=\\*+(?:\||/?s>|/?INST\]|/?SYS>))"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part as text and estimates how many tokens the model expands it to.

    Images use one token per patch, audio a fixed number per second and documents a fixed number per page.
    Attachments with a missing or invalid size fall back to ``unsized_tokens``. Text token counts are estimated from
    byte length. Subclass this to support another model.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512
    unsized_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as a struct of ``text``, ``tokens`` and ``is_attachment``. Unknown types are treated as text."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render the escaped text, treating null as an empty string."""
        text = escape(coalesce(part["text"], lit("")))
        return _build_rendered_part(
            text, ceil(octet_length(text) / self.bytes_per_token), is_attachment=False
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder with one token per patch."""
        patch_cols, patch_rows = (
            ceil(part[dimension] / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self._placeholder("image", when(patch_cols > 0, patch_cols * patch_rows))

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with one token per frame."""
        frames = part["seconds"] * self.tokens_per_second
        return self._placeholder(
            "audio", when(frames.try_cast("int").isNotNull(), ceil(frames))
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a fixed number of tokens per page."""
        return self._placeholder(
            "document", part["pages"].cast("long") * self.tokens_per_page
        )

    def _placeholder(self, part_type: str, token_count: Column) -> Column:
        token_count = when(token_count > 0, token_count).otherwise(self.unsized_tokens)
        return _build_rendered_part(
            lit(f"<|{part_type}|>"), token_count, is_attachment=True
        )


def escape(text: Column) -> Column:
    """Escape special tokens in ``text``."""
    return regexp_replace(text, r"([<\[])" + _CONTROL_SUFFIX_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"([<\[])\\" + _CONTROL_SUFFIX_PATTERN, "$1")


def to_text_parts(text: Column) -> Column:
    """Build the parts array for a text-only turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int | None = None,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts``) into one row per conversation, using a single shuffle.

    The output has ``conv_id``, ``segment``, the ``formatted`` text, ``loss_spans`` (zero-based, end-exclusive code
    point ranges of assistant text), ``attachments`` (in placeholder order, with ``start``, ``type``, ``uri`` and
    ``tokens``) and ``expanded_tokens``, which counts each special token as one. If ``segment_turns`` is set, each
    range of that many turn numbers becomes its own row, which distributes very long conversations across tasks.

    Turns are sorted by turn number (nulls last), then by role and content. Duplicate rows are kept. Null roles, texts
    and part lists are treated as empty, and text is never truncated. Rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored, and empty input produces empty output.
    """
    segment = (
        floor(col("turn") / segment_turns) if segment_turns else lit(0).cast("long")
    )
    role = coalesce(col("role").cast("string"), lit(""))
    segmented_df = turns_df.select(
        "conv_id", segment.alias("segment"), "turn", role.alias("role"), "parts"
    )
    segment_window = Window.partitionBy("conv_id", "segment")
    segmented_df = segmented_df.withColumn(
        "place",
        row_number().over(
            segment_window.orderBy(asc_nulls_last("turn"), "role", "parts")
        ),
    )
    parts_df = segmented_df.select(
        "*",
        array_size("parts").alias("count"),
        posexplode_outer("parts").alias("index", "part"),
    )

    is_first_part = coalesce("index", lit(0)) == 0
    is_last_part = coalesce(col("index") == col("count") - 1, lit(True))
    prefix = when(
        is_first_part, concat(lit(TURN), escape(col("role")), lit(BODY))
    ).otherwise("\n")
    rendered_df = parts_df.drop("parts").withColumns(
        {"before": prefix, "flat": visitor.visit(col("part"))}
    )
    fragment = concat("before", "flat.text", when(is_last_part, END).otherwise(""))
    preceding_window = segment_window.orderBy("place", "index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = (
        len(BEGIN)
        + coalesce(F.sum(length("piece")).over(preceding_window), lit(0))
        + length("before")
    )
    rendered_df = rendered_df.withColumn("piece", fragment).withColumn(
        "start", start_offset
    )

    is_attachment = col("flat.is_attachment")
    span = struct("start", (col("start") + length("flat.text")).alias("end"))
    attachment = struct("start", "part.type", "part.uri", "flat.tokens")
    body = array_join(_collect_sorted(struct("start", "piece"))["piece"], "")
    # Each turn adds three special tokens and its role; each subsequent part adds a newline.
    overhead_tokens = when(is_first_part, 4).otherwise(1)
    return rendered_df.groupBy("conv_id", "segment").agg(
        concat(lit(BEGIN), body, lit(FINISH)).alias("formatted"),
        _collect_sorted(
            when((col("role") == TRAINED_ROLE) & ~is_attachment, span)
        ).alias("loss_spans"),
        _collect_sorted(when(is_attachment, attachment)).alias("attachments"),
        (2 + F.sum(col("flat.tokens") + overhead_tokens)).alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's unescaped ``role`` and ``text``, keeping placeholders."""
    pattern = f"(?s){re.escape(TURN)}(.*?){re.escape(END)}"
    return transform(
        regexp_extract_all(formatted, lit(pattern), 1),
        lambda turn: struct(
            unescape(substring_index(turn, BODY, 1)).alias("role"),
            unescape(substring_index(turn, BODY, -1)).alias("text"),
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        # Include the character before the span, because decoding would strip a leading byte order mark.
        byte_start = (4 * span["start"] - 3).cast("int")
        byte_count = (4 * (span["end"] - span["start"] + 1)).cast("int")
        return unescape(
            substr(
                decode(substring(utf32_bytes, byte_start, byte_count), "UTF-32"), lit(2)
            )
        )

    # Fixed-width UTF-32 avoids scanning from the start for each span. The outer transform encodes the text only once.
    encoded = array(encode(formatted, "UTF-32"))
    span_texts = transform(
        encoded,
        lambda utf32_bytes: transform(
            loss_spans, lambda span: extract_span(utf32_bytes, span)
        ),
    )
    return array_join(flatten(span_texts), "")


def _build_rendered_part(
    text: Column, token_count: Column, is_attachment: bool
) -> Column:
    return struct(
        text.alias("text"),
        token_count.alias("tokens"),
        lit(is_attachment).alias("is_attachment"),
    )


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))
