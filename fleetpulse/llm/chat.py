"""Render each dialogue once with each participant as the assistant, using only Spark SQL.

All other participants appear as named users, and the loss mask covers only the assistant's
messages. A dialogue with n participants therefore yields n training examples::

    <|im_start|>user name=ada
    Is the build green?<|im_end|>
    <|im_start|>assistant
    It is.<|im_end|>
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    col,
    collect_set,
    concat,
    count,
    floor,
    ifnull,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetpulse.operators.skew import salted_join
from fleetpulse.session import staged

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end markers that delimit a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape each marker in `text` by inserting a space, to prevent message injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def message(self, turn: Column, perspective: Column) -> Column:
        """Render a turn as a struct of `head`, `body` (with the end marker) and `trained` flag."""
        speaker = turn["speaker"]
        is_assistant = speaker.eqNullSafe(perspective)
        name = regexp_replace(
            self.defused(ifnull(speaker, lit(UNKNOWN_SPEAKER))), r"\s", "_"
        )
        role = (
            when(is_assistant, "assistant")
            .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
            .otherwise(concat(lit("user name="), name))
        )
        return struct(
            concat(lit(self.start), role, lit("\n")).alias("head"),
            concat(self.defused(turn["text"]), lit(self.end)).alias("body"),
            is_assistant.alias("trained"),
        )


def _build_loss_mask(messages: Column) -> Column:
    """Return the spans of the bodies to train on, assuming a newline follows each message."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["next"] + length(message["head"])
        end = start + length(message["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("next"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_acc = struct(lit(0).cast("long").alias("next"), empty_spans.alias("spans"))
    return aggregate(messages, initial_acc, accumulate_spans)["spans"]


def _assign_sections(turns_df: DataFrame, section_turns: int) -> DataFrame:
    """Add a `section` field to the `stretch` grouping key.

    Groups with more than `section_turns` distinct turns are split by hash. Others get section 0.
    """

    def find_oversized_parts(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("stretch").agg(count("*").alias("members"))
        num_sections = ceil(col("members") / section_turns)
        return counts_df.withColumn("sections", num_sections).filter("sections > 1")

    def with_section(df: DataFrame, section: Column) -> DataFrame:
        group_key = struct(
            "stretch.conv_id", "stretch.part", section.cast("long").alias("section")
        )
        return df.withColumn("stretch", group_key)

    # This count does not read the text column and usually avoids the shuffles below.
    if not find_oversized_parts(turns_df).count():
        return with_section(turns_df, lit(0))
    turns_df = staged(turns_df.distinct())
    turn_hash = xxhash64("turn", "speaker", "text")
    joined_df = salted_join(
        turns_df, staged(find_oversized_parts(turns_df)), "stretch", turn_hash, "left"
    )
    return with_section(joined_df, pmod(turn_hash, ifnull("sections", lit(1))))


def render_dialogue_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    section_turns: int = 4096,
) -> DataFrame:
    """Render `turns_df` (conv_id, turn, text and `speaker_col`) from each speaker's perspective.

    Returns conv_id, perspective, part, section, n_turns, text and `mask`, the spans to train on as
    end-exclusive code point offsets. Dialogues are split into parts to bound the data per task:
    part n starts at turn n * `turns_per_part`, and concatenating the parts gives the full text.
    A part has one section unless duplicate or null turn numbers push it over `section_turns` turns.
    It is then split by hash into sections of about that size, each sorted and rendered separately.

    The `system` speaker keeps its role and null speakers appear as `unknown`. Neither gets a
    perspective, so a dialogue with no other speakers produces no rows. Null text is treated as
    empty, and rows with a null `conv_id` form one dialogue. Rows are deduplicated. Ties on turn
    number are broken by speaker and text, and turns with a null number come first in part 0.
    """
    part = ifnull(floor(col("turn") / turns_per_part), lit(0)).alias("part")
    keyed_df = turns_df.select(
        struct("conv_id", part).alias("stretch"),
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        ifnull("text", lit("")).alias("text"),
    )
    dialogue_key = struct("stretch.conv_id").alias("dialogue")
    participants_df = (
        keyed_df.filter(col("speaker") != SYSTEM_ROLE)
        .select(dialogue_key, "speaker")
        .distinct()
    )
    keyed_df = _assign_sections(keyed_df, section_turns)
    perspectives_df = (
        keyed_df.select("stretch", dialogue_key)
        .distinct()
        .join(participants_df, "dialogue")
    )
    sorted_turns = sort_array(collect_set(struct("turn", "speaker", "text")))
    parts_df = (
        keyed_df.groupBy("stretch")
        .agg(sorted_turns.alias("turns"))
        .join(perspectives_df, "stretch")
    )

    messages = transform("turns", lambda turn: template.message(turn, col("speaker")))
    lines = transform(
        "messages", lambda msg: concat(msg["head"], msg["body"], lit("\n"))
    )
    return parts_df.withColumn("messages", messages).select(
        "stretch.conv_id",
        col("speaker").alias("perspective"),
        "stretch.part",
        "stretch.section",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("text"),
        _build_loss_mask(col("messages")).alias("mask"),
    )
