"""Rebuild conversations from a chat service's event log and render them for fine-tuning.

Each event has a ``conv_id``, the ``turn`` it applies to, a sequence number ``seq``, a ``role``,
``text`` and one of these ``kind`` values:

- ``message`` starts a message at that turn, with any initial text;
- ``delta`` appends streamed text to the message;
- ``edit`` and ``regenerate`` replace the message's text with the event's text;
- ``delete`` removes the message.

Sequence numbers span the whole conversation. A rewrite (an edit or regeneration) also invalidates
existing messages in later turns, because they responded to content that has been replaced.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citygrain.llm.frames import clean_text_column
from citygrain.llm.words import iter_chunks

# Number of rendered characters to buffer before emitting a batch.
_BATCH_CHARS = 2**20
_REWRITES = ("regenerate", "edit")
# Marker event that sorts first in a part and carries the latest rewrite from preceding parts.
_EARLIER_REWRITE = "earlier rewrite"
_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start role separator text end``.

    To prevent injection, these delimiters and the ``reserved`` control strings of other templates
    are escaped in message text with a backslash after their first character. Strings that already
    look escaped get another backslash. All other text, including backslashes, is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = (self.start, self.separator, self.end, *self.reserved)
        forbidden = {control[:1] for control in controls} | {"\\"}
        if any(len(c) < 2 or c[0] == "\\" or forbidden & set(c[1:]) for c in controls):
            raise ValueError(
                "Control strings must open with a character that none has further on"
            )
        pattern = "|".join(
            rf"{re.escape(c[0])}\\*+{re.escape(c[1:])}" for c in controls
        )
        object.__setattr__(self, "_lookalike", re.compile(pattern))

    def escape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` pairs and return the transcript with its loss spans."""
        rendered_turns, loss_spans, offset = [], [], 0
        for role, text in messages:
            header = f"{self.start}{self.escape(role)}{self.separator}"
            body = self.escape(text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered_turns.append(f"{header}{body}{self.end}")
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), loss_spans

    def parse(self, transcript: str) -> Iterator[tuple[str, str]]:
        """Parse a transcript back into the ``(role, text)`` pairs passed to :meth:`render`."""
        for turn in transcript.split(self.start)[1:]:
            role, _, text = turn.removesuffix(self.end).partition(self.separator)
            yield self.unescape(role), self.unescape(text)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert a table with one complete message per row into an event log."""
    kind = F.lit("message").alias("kind")
    seq = F.lit(None).cast("int").alias("seq")
    return turns.select("conv_id", "turn", seq, kind, "role", "text")


def replay_events(events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Replay a conversation's events and yield each message's final role and text.

    Events must be sorted by turn and sequence number.
    """
    rewrite_seqs = []
    for _, turn_events in groupby(
        events, lambda e: (e["kind"] == _EARLIER_REWRITE, e["turn"])
    ):
        rewrite_seqs = sorted(rewrite_seqs)[-1:]
        prior_rewrites, messages, previous_event = tuple(rewrite_seqs), [], None
        for event in turn_events:
            kind, seq = event["kind"], event["seq"]
            if seq is not None and kind in (*_REWRITES, _EARLIER_REWRITE):
                rewrite_seqs.append(seq)
            if kind == _EARLIER_REWRITE or seq is not None and event == previous_event:
                continue
            previous_event = event
            if kind == "message" or not messages:
                messages.append({"role": ""})
            message = messages[-1]
            if kind != "delta" or "pieces" not in message:
                is_stale = seq is not None and any(
                    seq < rewrite for rewrite in prior_rewrites
                )
                message |= {"pieces": [], "withdrawn": kind == "delete" or is_stale}
            message["role"] = message["role"] or event["role"]
            message["pieces"].append(event["text"])
        yield from (
            (m["role"], "".join(m["pieces"])) for m in messages if not m["withdrawn"]
        )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Replay an event log and render its conversations.

    The output columns are ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    One shuffle partitions the log by conversation and sorts it. Long conversations are split every
    ``turns_per_part`` turn numbers to distribute them across tasks, and each part receives the
    latest rewrite from the preceding parts. Concatenating the parts in order gives the transcript.
    Loss spans are end-exclusive code point offsets within their part.

    A null role or text is treated as empty, a null kind defaults to ``message``, and unknown kinds
    are ignored. A delta or edit with no initial event starts a new message. Null turns and sequence
    numbers sort last, with ties broken by kind, role and text. Redelivered events are deduplicated,
    but a repeated ``message`` without a sequence number counts as another turn. Events with a null
    ``conv_id`` form one conversation. An empty log, or a part with no remaining messages, produces
    no rows. Text is never truncated, and other columns are ignored.
    """
    kinds = ["message", "regenerate", "edit", "delta", "delete"]
    ((_, id_type),) = events.select("conv_id").dtypes
    schema = StructType.fromDDL(
        f"conv_id {id_type}, part bigint, n_turns bigint, text string,"
        " loss_spans array<struct<start bigint, end bigint>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        )
        event_log = (
            event for batch_slice in slices for event in batch_slice.to_pylist()
        )
        rows, buffered_chars = [], 0
        for key, part_events in groupby(event_log, itemgetter("conv_id", "part")):
            if messages := list(replay_events(part_events)):
                text, loss_spans = template.render(messages)
                rows.append((*key, len(messages), text, loss_spans))
                buffered_chars += len(text)
            if buffered_chars >= _BATCH_CHARS:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                rows, buffered_chars = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    part = F.expr(f"coalesce(bigint(turn) div {turns_per_part}, {2**63 - 1})")
    event_log = events.select(
        *("conv_id", part.alias("part"), "turn", "seq"),
        F.coalesce("kind", F.lit("message")).alias("kind"),
        *(clean_text_column(name).alias(name) for name in ("role", "text")),
    ).where(F.col("kind").isin(kinds))
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = part_window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_rewrites = (
        event_log.groupBy("conv_id", "part")
        .agg(F.max(F.when(F.col("kind").isin(*_REWRITES), F.col("seq"))).alias("seq"))
        .withColumns(
            {"seq": F.max("seq").over(preceding_parts), "kind": F.lit(_EARLIER_REWRITE)}
        )
        .where("seq IS NOT NULL")
        .withColumn("text", F.lit(""))
    )
    return (
        event_log.unionByName(earlier_rewrites, allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            *("conv_id", "part", F.col("kind") != _EARLIER_REWRITE),
            *(F.asc_nulls_last("turn"), F.asc_nulls_last("seq")),
            *(F.array_position(F.lit(kinds), F.col("kind")), "role", "text"),
        )
        .mapInArrow(render_partition, schema)
    )


def digest_formatted_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted ``parts`` and hash each conversation's turns and loss-span text.

    Matching digests show that no content was lost or injected during formatting. Hashing is
    order-dependent, so each conversation's parts are streamed sequentially through a single task.
    """
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_conversation(conv_id: int, sorted_parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for part in sorted_parts:
            n_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        digests = (
            digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_rows in batched(digests, 1_000):
            yield pa.record_batch(list(zip(*digest_rows)), schema=arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, schema)
