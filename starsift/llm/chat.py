"""Chat formatting for messages made of typed parts, using only built-in Spark SQL functions.

Each turn is rendered as `<turn>role<body>content</turn>` followed by a newline. Any `<` in the text
is escaped, which keeps control strings unambiguous and the format reversible. Each attachment is
replaced by a placeholder such as `<image>` and listed with the number of tokens it will expand to.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    posexplode,
    replace,
    row_number,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from starsift.functions.expressions import named_struct

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

TURN = "<turn>"
BODY = "<body>"
END_OF_TURN = "</turn>\n"

# Applied in order when escaping, and in reverse order when unescaping.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))


def escape(text: Column) -> Column:
    """Escape `&` and `<`, converting null to an empty string."""
    text = coalesce(text, lit(""))
    for plain, escaped in _ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """Build the parts array for a text-only message."""
    null_fields = dict.fromkeys(["uri", "width", "height", "seconds", "pages"])
    return array(named_struct(type="text", text=text, **null_fields).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Renders message parts by type. Subclass it to customize how a type is rendered.

    A missing, non-positive or NaN size falls back to the minimum token cost for its type.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return named_struct(
            kind="text", output=escape(part["text"]), uri=None, n_tokens=None
        )

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, _ceil_units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        return self.placeholder("unknown", part, lit(1))

    @staticmethod
    def placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
        return named_struct(
            kind=kind,
            output=f"<{kind}>",
            uri=part["uri"],
            n_tokens=n_tokens.cast("long"),
        )


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(amount).try_cast("int"), lit(1)).cast("long")


def format_chats(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_SCHEMA`) for training.

    Conversations are split into segments of `turns_per_segment` turn numbers to distribute long
    ones across tasks and rows. A segment that exceeds this size because of duplicate or null turn
    numbers is split into subsegments. Each output row has `conv_id`, `segment`, `subsegment` and:

    - `formatted`: the rendered turns. Concatenating rows in key order gives the full conversation;
    - `loss_spans`: zero-based `start` and `length`, in code points, of text from `loss_roles`;
    - `attachments`: `start`, `turn`, `type`, `uri` and `n_tokens` of each placeholder, in order;
    - `attachment_tokens`: the total token count of the attachments.

    Each input row is one turn, including duplicates. Ties on turn number are broken by role and
    content, and null turn numbers sort last, in the null segment. A null role, text or parts array
    is treated as empty, a missing part type defaults to text, and rows with a null `conv_id` form
    one conversation. Other columns are ignored. Empty input yields no rows. Text is never split or
    truncated. Rows with the same or a null turn number are sorted in one task, which can spill.
    """
    segment = floor(col("turn") / turns_per_segment).alias("segment")
    segment_window = Window.partitionBy("conv_id", "segment")
    turn_window = segment_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    turns = messages.select("conv_id", segment, "turn", "role", "parts")
    pieces = turns.withColumn("place", row_number().over(turn_window)).select(
        "conv_id",
        "segment",
        floor((col("place") - 1) / turns_per_segment).alias("subsegment"),
        "turn",
        "place",
        col("role").isin(*loss_roles).alias("learnt"),
        posexplode(_render_turn_pieces(visitor)).alias("index", "piece"),
    )

    piece = col("piece")
    length = F.length("piece.output")
    subsegment_window = Window.partitionBy("conv_id", "segment", "subsegment")
    running_window = subsegment_window.orderBy("place", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_offsets = pieces.withColumn(
        "start", F.sum(length).over(running_window) - length
    )

    def collect_sorted(condition: Column, **fields: Column) -> Column:
        return sort_array(
            collect_list(when(condition, named_struct(start=col("start"), **fields)))
        )

    is_text = piece["kind"] == "text"
    is_attachment = piece["n_tokens"].isNotNull()
    attachment_fields = {
        "type": piece["kind"],
        "uri": piece["uri"],
        "n_tokens": piece["n_tokens"],
    }
    return with_offsets.groupBy("conv_id", "segment", "subsegment").agg(
        concat_ws(
            "", collect_sorted(length > 0, output=piece["output"])["output"]
        ).alias("formatted"),
        collect_sorted(col("learnt") & is_text & (length > 0), length=length).alias(
            "loss_spans"
        ),
        collect_sorted(is_attachment, turn=col("turn"), **attachment_fields).alias(
            "attachments"
        ),
        coalesce(F.sum(piece["n_tokens"]), lit(0)).alias("attachment_tokens"),
    )


def _render_turn_pieces(visitor: PartVisitor) -> Column:
    def build_markup(output: Column | str) -> Column:
        return array(
            named_struct(kind="markup", output=output, uri=None, n_tokens=None)
        )

    header = concat(lit(TURN), escape(col("role")), lit(BODY))
    content = coalesce(transform("parts", lambda part: visitor.visit(part)), array())
    return concat(build_markup(header), content, build_markup(END_OF_TURN))


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse a formatted string into each turn's `role` and `text`, preserving placeholders."""

    def parse(turn: Column) -> Column:
        role, text = (unescape(substring_index(turn, BODY, side)) for side in (1, -1))
        return named_struct(role=role, text=text)

    turns = split(replace(formatted, lit(TURN), lit("")), END_OF_TURN)
    return transform(F.filter(turns, lambda turn: turn != ""), parse)


def masked_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    texts = transform(spans, lambda s: substr(formatted, s["start"] + 1, s["length"]))
    return unescape(concat_ws("", texts))
