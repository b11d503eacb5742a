"""Rebuilding conversations from event logs and rendering them for training, with built-in functions only.

An event has a ``conv_id``, the ``turn`` and ``message_id`` that it belongs to, its order ``seq``, a ``kind``, and
perhaps a ``role`` and a ``text``:

=============== ===========================================================================
``message``     opens a message, with its role and its first text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the answer so far and starts again with its own text, if it has any
``delete``      withdraws the message, unless a later event gives it a new text
=============== ===========================================================================

Logs are partitioned by conversation and *part*, a stretch of ``turns_per_part`` turns, so a conversation of any length
is spread over the cluster. Folding and rendering share that one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from tradeshelf.operators.joins import join_summary

TURNS_PER_PART = 256
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_REPLACING_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_MESSAGE_KEY_COLUMNS = ("conv_id", "part", "turn", "message_id")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """The final messages of a log: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events apply in order of ``seq``, null first. On a tie a replacing event goes before a delta, then kind and text
    decide. An event that was delivered twice applies once. The last role given holds. A null text is empty, events of
    a null or unknown kind are ignored, and a null key is a value like any other. Other columns are not read.
    """
    log = events.filter(col("kind").isin(*_REPLACING_EVENT_TYPES, "delta")).select(
        "conv_id",
        _part_number(turns_per_part),
        "turn",
        "message_id",
        struct(
            "seq",
            (col("kind") == "delta").alias("appends"),
            "kind",
            coalesce("text", lit("")).alias("text"),
            "role",
        ).alias("event"),
    )
    histories = log.repartition("conv_id", "part").groupBy(*_MESSAGE_KEY_COLUMNS)
    histories = histories.agg(sort_array(collect_set("event")).alias("events"))
    appended = array_position(reverse(col("events.appends")), False).cast("int")
    current = when(appended > 0, F.slice("events", -appended, appended)).otherwise(
        col("events")
    )
    folded = histories.select(
        *_MESSAGE_KEY_COLUMNS,
        try_element_at(array_compact("events.role"), lit(-1)).alias("role"),
        current.alias("current"),
    )
    standing = folded.filter("current[0].kind <> 'delete'")
    return standing.select(
        *_MESSAGE_KEY_COLUMNS, "role", array_join("current.text", "").alias("text")
    )


def render_conversations(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """One row per part of a conversation: ``conv_id``, ``part``, the ``formatted`` turns, and their ``loss_spans``.

    A turn is ``TURN_START``, the percent-encoded role, a line break, the :func:`escape`-d text and ``TURN_END``. A loss
    span is the ``start``, from 0, and ``length``, in code points, of a text of the ``trained_role``.

    Messages go by ``turn``, null last, then by role and text, and equal messages are all kept. A null role or text is
    empty. Other columns are not read, and no rows give no rows.
    """
    turns = messages.select(
        "conv_id",
        "part",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    ).withColumns(
        {
            "head": concat(lit(TURN_START), url_encode("role"), lit("\n")),
            "body": escape("text"),
        }
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    size = length("head") + length("body") + len(TURN_END)
    end = F.sum(size).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    placed = turns.withColumn("start", end - len(TURN_END) - length("body"))
    rendered = struct("start", concat("head", "body", lit(TURN_END)).alias("turn"))
    span = when(
        col("role") == trained_role, struct("start", length("body").alias("length"))
    )
    return placed.groupBy("conv_id", "part").agg(
        array_join(sort_array(collect_list(rendered))["turn"], "").alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def escape(text: Column | str) -> Column:
    """Put one more backslash between each ``<`` and ``|``, so that no text can spell a control string."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column | str) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text."""

    def parse(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substring(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse)


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """All text under the loss mask, unescaped and with nothing between the spans."""
    pieces = transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(pieces, "")


def audit_log(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Fold and render a log, and return the :func:`audit_rendering` of that."""
    rendered = render_conversations(replay_events(events, turns_per_part))
    return audit_rendering(
        rendered, events.select("conv_id", _part_number(turns_per_part))
    )


def audit_rendering(rendered: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Counts and SHA-256 digests of what reads back from each conversation's parts, to compare with its source.

    A conversation of one part is digested where it lies. A digest has to see its text in order, so the parts of a
    longer one are brought together in one row. Which those are is read from ``parts``, by default ``rendered`` itself:
    any table that has at least every ``conv_id`` and ``part`` of it.
    """
    known = (rendered if parts is None else parts).groupBy("conv_id")
    several = expr(
        "min(part) < max(part) OR count(part) BETWEEN 1 AND count(*) - 1 AS is_long"
    )
    rendered = rendered.select("conv_id", "part", "formatted", "loss_spans")
    read_back = join_summary(
        rendered, known.agg(several).filter("is_long"), ["conv_id"]
    ).select(
        "conv_id",
        "part",
        "is_long",
        parse_turns("formatted").alias("turns"),
        extract_loss_text("formatted", "loss_spans").alias("loss"),
        length("formatted").alias("chars"),
    )
    lines = expr(
        "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    )
    texts = {"turns_sha256": lines, "loss_sha256": col("loss")}
    sent = (
        when(col("is_long"), text).otherwise(sha2(text, 256)).alias(name)
        for name, text in texts.items()
    )
    whole = read_back.groupBy("conv_id", "is_long").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(length("loss")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        sort_array(collect_list(struct(isnull("part"), "part", *sent))).alias("parts"),
    )

    def digest(name: str) -> Column:
        received = array_join(col("parts")[name], "")
        return when(col("is_long"), sha2(received, 256)).otherwise(received).alias(name)

    return whole.select(
        "conv_id",
        "n_turns",
        digest("turns_sha256"),
        "loss_chars",
        digest("loss_sha256"),
        "formatted_chars",
    )


def _part_number(turns_per_part: int) -> Column:
    return expr(f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}").alias(
        "part"
    )
