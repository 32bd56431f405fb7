"""Format reply trees as conversations for chat training.

Answers to a message may branch. Each branch, from the tree's first message to a last
one, can be a conversation. Self-joins that double their reach find every message's depth
and the score of the path above it, so a chain of a thousand replies takes ten joins. The
best branches of each tree are then expanded into their messages and written with marked
turns; marks that occur inside a message are escaped, so the text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ranking import global_positions, top_k_per_group
from rillet.scratch import saved

#: What begins and ends a turn.
TURN_START, TURN_END = "### ", "</turn>"
#: Messages of this role are what a model learns to write.
LEARNED_ROLE = "assistant"
#: A conversation longer than this continues in a further row: bounds a row's size.
PART_CHARS = 1 << 22

_KEY = ["tree_id", "message_id"]


def escaped(text: str) -> str:
    """``text`` without turn marks: a backslash breaks them up, and doubles itself."""
    return re.sub("#(?=#)", r"#\\", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def formatted_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A marked turn, and where its text starts and ends."""
    head = f"{TURN_START}{escaped(role or '').replace(':', chr(92) + ':')}: "
    body = escaped(text or "")
    return f"{head}{body}{TURN_END}\n", len(head), len(head) + len(body)


def turns_of(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a formatted conversation."""
    head, at = re.compile(re.escape(TURN_START) + r"((?:[^\\:]|\\.)*): ", re.DOTALL), 0
    while at < len(formatted):
        match = head.match(formatted, at)
        end = formatted.index(TURN_END, match.end())
        yield unescaped(match[1]), unescaped(formatted[match.end() : end])
        at = end + len(TURN_END) + 1


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree, one row per message of a path.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``. Returns
    ``tree_id``, ``leaf_id``, ``path_score`` (the mean score, NULL as 0), ``message_id`` and
    ``depth`` (1 for the root). Ties go to the smaller ``leaf_id``. A message whose parent is
    NULL or not in its tree is a root. Left out are messages with a NULL tree or id, and
    those in or below a circle of parents. Of repeated ids the smallest parent counts.
    """
    nodes = (
        messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
        .groupBy(*_KEY)
        .agg(F.min("parent_id").alias("parent_id"), F.max(F.coalesce("score", F.lit(0))).cast("double").alias("score"))
    )
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    # Of every message: the one so many steps above it, and the depth and score of the path below that one.
    state, _ = saved(
        nodes.join(known, ["tree_id", "parent_id"], "left").select(*_KEY, "up", "score", F.lit(1).alias("depth")),
        "reply-trees",
    )
    parents = state.select("tree_id", F.col("up").alias("message_id"))
    leaves = state.select(*_KEY).join(parents, _KEY, "left_anti")
    total, jumps = state.count(), []
    rooted, below = state.where(F.col("up").isNull()), state.where(F.col("up").isNotNull())
    while 1 << len(jumps) <= total and below.take(1):
        jumps.append(below.select(*_KEY, "up"))
        above = rooted.unionByName(below).select(
            "tree_id",
            F.col("message_id").alias("up"),
            F.col("up").alias("next_up"),
            F.col("score").alias("more_score"),
            F.col("depth").alias("more_depth"),
        )
        longer = below.join(above, ["tree_id", "up"]).select(
            *_KEY,
            F.col("next_up").alias("up"),
            (F.col("score") + F.col("more_score")).alias("score"),
            (F.col("depth") + F.col("more_depth")).alias("depth"),
        )
        state, _ = saved(longer, "reply-trees")
        rooted, below = rooted.unionByName(state.where(F.col("up").isNull())), state.where(F.col("up").isNotNull())
    scored = rooted.join(leaves, _KEY).withColumn("path_score", F.col("score") / F.col("depth"))
    order = [F.col("path_score").desc(), F.col("message_id").asc()]
    best = top_k_per_group(scored, ["tree_id"], order, per_tree)
    members, _ = saved(
        best.select("tree_id", F.col("message_id").alias("leaf_id"), "path_score", "message_id", "depth"), "reply-trees"
    )
    for place, jump in enumerate(jumps):  # each doubles the stretch of path that is known
        steps = 1 << place
        further = members.where(F.col("depth") > steps).join(jump, _KEY)
        found, _ = saved(
            further.select(
                "tree_id", "leaf_id", "path_score", F.col("up").alias("message_id"), (F.col("depth") - steps).alias("depth")
            ),
            "reply-trees",
        )
        members = members.unionByName(found)
    return members


def formatted_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best branches of each tree, each as one conversation.

    ``messages`` also has ``role`` and ``text``; NULLs count as empty. Returns ``tree_id``,
    ``leaf_id``, ``part``, ``text``, and ``loss``: the spans of ``text`` (code points) that a
    model learns to write. Only a conversation longer than PART_CHARS has more than one
    part; parts end between turns. Other columns are ignored; an empty table gives no rows.
    """
    said = messages.groupBy(*_KEY).agg(F.min(F.struct("role", "text")).alias("said"))
    turns = (
        branches(messages, per_tree)
        .join(said, _KEY)
        .select("tree_id", "leaf_id", "depth", "said.role", "said.text")
        .repartition("tree_id", "leaf_id")
        .sortWithinPartitions("tree_id", "leaf_id", "depth")
    )
    tree, leaf = (turns.schema[c].dataType.simpleString() for c in ("tree_id", "leaf_id"))
    schema = f"tree_id {tree}, leaf_id {leaf}, part int, text string, loss array<struct<start:long,end:long>>"
    return turns.mapInArrow(_conversations, schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from turns that come in order."""
    loss_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    key, part, pieces, loss, size = None, 0, [], [], 0
    types = None

    def row() -> tuple:
        return (*key, part, "".join(pieces), loss)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [*types, pa.int32(), pa.string(), loss_type]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=["tree_id", "leaf_id", "part", "text", "loss"])

    for batch in batches:
        types, done = [batch.schema.field(c).type for c in ("tree_id", "leaf_id")], []
        for turn in batch.to_pylist():
            own = turn["tree_id"], turn["leaf_id"]
            if own != key or size > PART_CHARS:
                if key is not None:
                    done.append(row())
                part = part + 1 if own == key else 0
                key, pieces, loss, size = own, [], [], 0
            piece, start, end = formatted_turn(turn["role"], turn["text"])
            if turn["role"] == LEARNED_ROLE:
                loss.append({"start": size + start, "end": size + end})
            pieces.append(piece)
            size += len(piece)
        if done:
            yield table(done)
    if key is not None:
        yield table([row()])


def messages_of(conversations: DataFrame) -> DataFrame:
    """Conversations without branches (``conv_id``, ``turn``, ``role``, ``text``) as reply trees.

    Each row answers the one before it by ``turn``; equal turns go by role, then text.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    placed = global_positions(conversations.select("conv_id", "turn", "role", "text"), order, "message_id")
    return placed.select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        (F.col("message_id") - 1).alias("parent_id"),
        F.lit(0).alias("score"),
        "role",
        "text",
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, from what can be read back out of their text.

    ``n_turns``; ``turns_sha256`` over role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` of the text to be learned; ``formatted_chars``.
    """
    parts = formatted.repartition("tree_id", "leaf_id").sortWithinPartitions("tree_id", "leaf_id", "part")
    tree = formatted.schema["tree_id"].dataType.simpleString()
    schema = (
        f"conv_id {tree}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return parts.mapInArrow(_digests, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    key, kinds = None, None
    n_turns = loss_chars = chars = 0
    turns, learned = hashlib.sha256(), hashlib.sha256()

    def row() -> tuple:
        return key[0], n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        kinds = [batch.schema.field("tree_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done = []
        for part in batch.to_pylist():
            own = part["tree_id"], part["leaf_id"]
            if own != key:
                if key is not None:
                    done.append(row())
                key, n_turns, loss_chars, chars = own, 0, 0, 0
                turns, learned = hashlib.sha256(), hashlib.sha256()
            for role, text in turns_of(part["text"]):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss"]:
                text = unescaped(part["text"][span["start"] : span["end"]])
                learned.update(text.encode())
                loss_chars += len(text)
            chars += len(part["text"])
        if done:
            yield table(done)
    if key is not None:
        yield table([row()])
