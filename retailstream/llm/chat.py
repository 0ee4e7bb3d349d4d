"""Convert a chat service's event log into training text with a loss mask.

An event has ``conv_id``, ``turn`` (the message it applies to), ``seq``, ``kind``, ``role`` and ``text``:

| kind | effect on the message |
| --- | --- |
| ``message`` | initializes it with ``text`` |
| ``delta`` | appends ``text`` |
| ``edit``, ``regenerate`` | replaces its content with ``text`` |
| ``delete`` | removes it from the conversation until it is initialized again |

Conversations are split into parts with a fixed number of turns, so a very long one is spread across tasks and rows.
The log is shuffled once, by conversation and part; message reconstruction and rendering both reuse that partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstream.llm.frames import text_or_empty

RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    In roles and texts, a backslash is escaped as ``\\0`` and the markers as ``\\1`` and ``\\2``; in roles, a newline
    is escaped as ``\\3``. Content therefore cannot inject a marker, and the original text can always be recovered.
    """

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for marker in (self.turn_start, self.turn_end):
            if marker[:1] + marker[-1:] != "<>" or set(marker[1:-1]) & {
                "<",
                ">",
                ESCAPE,
                "\n",
            }:
                raise ValueError(
                    f"{marker!r} must be a name in angle brackets, so that no text can complete it"
                )
        if self.turn_start == self.turn_end:
            raise ValueError("the markers must differ")

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for code, token in enumerate(
            (ESCAPE, self.turn_start, self.turn_end, *extra_tokens)
        ):
            text = F.replace(text, F.lit(token), F.lit(f"{ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        for code, token in reversed(
            list(enumerate((ESCAPE, self.turn_start, self.turn_end, "\n")))
        ):
            text = F.replace(text, F.lit(f"{ESCAPE}{code}"), F.lit(token))
        return text

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array with the ``role`` and ``text`` of each turn."""

        def parse_turn(body: Column) -> Column:
            newline_pos = F.instr(body, "\n")
            role = F.substring(
                F.left(body, newline_pos - 1), len(self.turn_start) + 1, newline_pos
            )
            text = F.substr(body, newline_pos + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(rendered, rf"\Q{self.turn_end}\E\n"), ""), parse_turn
        )

    def masked_texts(self, rendered: Column, spans: Column) -> Column:
        """Extract the original, unescaped text of each loss mask span."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                F.substr(rendered, span.start + 1, span.end - span.start)
            ),
        )


def reconstruct_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay an event log and return the final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    A message's events are applied in ``seq`` order, nulls first. Events with the same ``seq``, such as redeliveries,
    are deduplicated to the first by kind, role and text. Events with a null or unknown kind are ignored, and deltas
    need no preceding start event. The last non-null role is used. Null texts and roles become empty strings. A null
    ``conv_id`` or ``turn`` is treated as a regular key. Other columns are dropped.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    valid_events = events.where(F.col("kind").isin("delta", *RESET_EVENT_TYPES))
    log_df = valid_events.select(
        "conv_id", part, "turn", "seq", "kind", "role", "text"
    ).repartition("conv_id", "part")

    event_window = Window.partitionBy("conv_id", "part", "turn").orderBy(
        "seq", "kind", "role", "text"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_df = log_df.withColumns(
        {
            "step": F.row_number().over(event_window),
            "seq_before": F.lag("seq").over(event_window),
        }
    )
    log_df = log_df.where(
        (F.col("step") == 1) | ~F.col("seq").eqNullSafe(F.col("seq_before"))
    )
    last_reset = F.max(
        F.when(F.col("kind").isin(*RESET_EVENT_TYPES), F.col("step")).otherwise(0)
    )
    log_df = log_df.withColumns(
        {
            "restart": last_reset.over(full_window),
            "last_role": F.last("role", ignorenulls=True).over(full_window),
        }
    )

    fragments = F.sort_array(
        F.collect_list(F.struct("step", text_or_empty("text").alias("text")))
    )
    return (
        log_df.where(F.col("step") >= F.col("restart"))
        .groupBy("conv_id", "part", "turn", text_or_empty("last_role").alias("role"))
        .agg(
            F.array_join(fragments["text"], "").alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("deleted"),
        )
        .where(~F.col("deleted"))
        .drop("deleted")
    )


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render reconstructed messages into ``n_turns``, ``text`` and ``loss_spans`` per ``conv_id`` and ``part``.

    Spans cover the texts of the trained role, as zero-based, end-exclusive code point offsets. Concatenating the
    parts of a conversation in order, nulls last, gives its full text.
    """
    header = F.concat(
        F.lit(template.turn_start), template.escape(F.col("role"), "\n"), F.lit("\n")
    )
    footer = template.turn_end + "\n"
    turns = messages.withColumn("body", template.escape(F.col("text")))
    turns = turns.select(
        "conv_id",
        "part",
        "turn",
        F.concat(header, "body", F.lit(footer)).alias("rendered"),
        F.when(F.col("role") == template.trained_role, F.length("body")).alias(
            "trained_chars"
        ),
    )
    span_end = F.sum(F.length("rendered")).over(
        Window.partitionBy("conv_id", "part").orderBy("turn")
    ) - len(footer)
    span = F.struct((F.col("end") - F.col("trained_chars")).alias("start"), "end")
    return (
        turns.withColumn("end", span_end)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("turn", "rendered")))["rendered"],
                "",
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("trained_chars").isNotNull(), span))
            ).alias("loss_spans"),
        )
    )
