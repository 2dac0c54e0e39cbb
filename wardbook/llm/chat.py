"""Chat templating for supervised fine-tuning.

A template defines how a turn is rendered, which of its segments contribute to the loss, and a
finite-state machine over roles: the state is the previous role, and the transitions are the allowed
next roles. Formatting uses only built-in Spark functions, on parts with a bounded number of turns.
Nearly every conversation fits in one part, so its text is shuffled once. Longer conversations are
numbered with a range sort and then split, so even a heavily skewed one is distributed across tasks.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardbook.llm import jobs
from wardbook.llm.jobs import Batches
from wardbook.operators.ranking import add_row_numbers
from wardbook.workspace import materialize

# The state before the first turn. It cannot collide with a role, as roles are percent-encoded.
START = "(start)"

ROLE, TEXT = "{role}", "{text}"

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Segment:
    """One segment of a turn, included in the loss for the roles in ``loss_for``.

    ``pattern`` is either literal text with an optional ROLE placeholder, or exactly TEXT.
    """

    pattern: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The ``segments`` of a turn and the allowed ``transitions`` from START and from each role.

    Control strings in a turn's text are escaped by inserting a backslash after the first character,
    even if backslashes are already there. Escaping is reversible and leaves other text unchanged.
    """

    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]
    transitions: Mapping[str, tuple[str, ...]]

    def __post_init__(self) -> None:
        patterns = [segment.pattern for segment in self.segments]
        prefix, _, suffix = "".join(patterns).partition(TEXT)
        if (
            TEXT not in patterns
            or TEXT in suffix
            or prefix.count(ROLE) != 1
            or ROLE in suffix
        ):
            raise ValueError(
                "a turn must show its role once, and then its text in one segment"
            )
        if not suffix.startswith(self.control_strings):
            raise ValueError("a control string must follow the text")
        reserved = {"\\", *(control[:1] for control in self.control_strings)}
        if any(
            len(control) < 2 or reserved & {*control[1:]}
            for control in self.control_strings
        ):
            raise ValueError(
                "control strings must not hold a backslash or each other's beginning"
            )

    def _escape_places(self, backslash: str) -> str:
        """Build a Java- and Python-compatible regex matching ``backslash`` in control strings."""
        return "|".join(
            rf"(?<={re.escape(control[0])}){backslash}(?=\\*{re.escape(control[1:])})"
            for control in self.control_strings
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._escape_places(""), r"\\")

    def unescape(self, text: str) -> str:
        return re.sub(self._escape_places(r"\\"), "", text)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed."""
        allowed = [
            f"{src} {dst}"
            for src, targets in self.transitions.items()
            for dst in targets
        ]
        return F.concat_ws(" ", state, role).isin(allowed)

    def spell(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of segments, each with its ``text`` and a ``loss`` flag."""

        def render_segment(segment: Segment) -> Column:
            markup = F.replace(F.lit(segment.pattern), F.lit(ROLE), role)
            content = self.escape(text) if segment.pattern == TEXT else markup
            return F.struct(
                content.alias("text"), role.isin(*segment.loss_for).alias("loss")
            )

        return F.array(*map(render_segment, self.segments))

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into a ``(role, text)`` pair per turn."""
        regex = re.escape("".join(segment.pattern for segment in self.segments))
        regex = regex.replace(re.escape(ROLE), r"([\w%+.*-]*)").replace(
            re.escape(TEXT), "(.*?)"
        )
        fields = re.split(regex, formatted, flags=re.DOTALL)
        if any(fields[::3]):
            raise ValueError("the text does not follow the template")
        return list(
            zip(map(unquote_plus, fields[1::3]), map(self.unescape, fields[2::3]))
        )


CHAT_ML = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment(TEXT, loss_for=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>"),
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
)


def _collect_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single ``part`` with ordered ``roles`` and ``texts``."""
    turn = F.struct(F.isnull("turn"), "turn", "role", "text")
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return grouped.select(
        "conv_id",
        F.lit(0).cast("long").alias("part"),
        F.lit(True).alias("whole"),
        F.lit(START).alias("state"),
        F.col("turns.role").alias("roles"),
        F.col("turns.text").alias("texts"),
    )


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts with ordered ``roles``, ``texts`` and an initial ``state``."""
    order = [F.asc_nulls_last("turn"), "role", "text"]
    numbered = add_row_numbers(turns, order, "position", groups=["conv_id"])

    # Copy each part's last turn into the next part to provide its initial state.
    current_part, next_part = (
        F.floor((F.col("position") - lag) / part_turns) for lag in (1, 0)
    )
    exploded = numbered.withColumn(
        "part", F.explode(F.sequence(current_part, next_part))
    )
    in_part = F.col("part") == current_part
    turn = F.struct("position", "role", "text")
    grouped = exploded.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.when(in_part, turn))).alias("turns"),
        F.max(F.when(~in_part, F.url_encode("role"))).alias("state"),
    )
    return grouped.where(F.size("turns") > 0).select(
        "conv_id",
        "part",
        F.lit(False).alias("whole"),
        F.coalesce("state", F.lit(START)).alias("state"),
        F.col("turns.role").alias("roles"),
        F.col("turns.text").alias("texts"),
    )


def _build_conversation_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group turns into parts, first finding the conversations to split from their ids alone."""
    join_key = F.struct("conv_id").alias("key")
    turn_counts = turns.groupBy("conv_id").count()
    long_keys = materialize(
        turn_counts.where(F.col("count") > part_turns).select(join_key)
    )
    short_convs, long_convs = (
        turns.select("*", join_key).join(long_keys, "key", how).drop("key")
        for how in ("anti", "semi")
    )
    return _collect_conversations(short_convs).unionByName(
        _split_conversations(long_convs, part_turns)
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, part_turns: int = 256
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and zero-based ``part``, each with at most ``part_turns`` turns.
    ``text`` is the formatted text, and ``segments`` is the same content with loss flags.
    ``misplaced`` lists the one-based positions in the conversation of turns with an invalid role
    transition. These turns are still formatted, and the state machine continues from their role.
    ``whole`` is true if the conversation has only one part.

    Null texts and roles are treated as empty, and text is never truncated or split. Roles are
    percent-encoded. Null turn numbers sort last, and ties are broken by role and then text.
    Duplicate rows are kept as separate turns. Rows with a null id form one conversation. Empty
    input returns no rows. Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("a part must hold at least one turn")

    def position_if_misplaced(role: Column, index: Column) -> Column:
        state = F.coalesce(F.get("roles", index - 1), "state")
        return F.when(
            ~template.allows(state, role), F.col("part") * part_turns + index + 1
        )

    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    parts = _build_conversation_parts(
        turns.select("conv_id", "turn", *filled_cols), part_turns
    )
    encoded = parts.withColumn("roles", F.transform("roles", F.url_encode))
    return encoded.select(
        "conv_id",
        "part",
        "whole",
        F.flatten(F.zip_with("roles", "texts", template.spell)).alias("segments"),
        F.array_compact(F.transform("roles", position_if_misplaced)).alias("misplaced"),
    ).withColumn("text", F.array_join("segments.text", ""))


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "valid": True,
    }
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            stats["n_turns"] += 1
        for text in map(template.unescape, part["under_loss"]):
            loss_hash.update(text.encode())
            stats["loss_chars"] += len(text)
        stats["formatted_chars"] += len(part["text"])
        stats["valid"] &= not part["misplaced"]
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Return one row of checksums per formatted conversation, for validation against the source.

    ``turns_sha256`` hashes the role and text of the ``n_turns`` parsed turns, each followed by
    a newline. ``loss_sha256`` hashes the ``loss_chars`` unescaped characters included in the loss.
    ``valid`` is true if no turn is misplaced. Single-part conversations need no shuffle. Hashing is
    sequential, so the parts of a split conversation stream through one task, a batch at a time.
    """

    def digest_batches(batches: Batches) -> Batches:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = itertools.groupby(parts, key=lambda part: part["conv_id"])
        rows = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in conversations
        )
        while chunk := list(itertools.islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"].alias(
        "under_loss"
    )
    columns = [F.col("conv_id").cast("long"), "part", "text", "misplaced", loss_texts]
    unsplit, split = (
        formatted.where(F.col("whole") == flag).select(columns)
        for flag in (True, False)
    )
    ordered = split.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return jobs.map_batches(unsplit, digest_batches, schema).union(
        jobs.map_batches(ordered, digest_batches, schema)
    )
