"""Repairing the turn order of conversations at least cost, and rendering them.

A legal conversation is an optional system turn followed by user and assistant turns in
alternation, from a user turn to an assistant turn.  Dynamic programming over this
automaton decides for each turn whether it keeps its role, gets another one, or joins the
turn before it, and where an empty turn is inserted.

Turns are processed in chunks.  The cheapest way from any state to any other through a chunk
is a small matrix, and matrices combine in any grouping, so even a conversation that
holds much of the table is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.sources.tables import read_table

# What has been said last: nothing, a system turn, a user turn or an assistant turn.
ROLES = ("", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
# The roles that may follow each state.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

MERGE_COST, RELABEL_COST, INSERT_COST = 1, 2, 3
# A chunk holds the turns of one conversation whose numbers agree in all but the last digits.
CHUNK_TURNS = 1000

OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"

REPAIRED_SCHEMA = ("conv_id long, turn long, role string, new_role string, merged boolean, inserted string, "
                   "cost int, rendered string")


def _steps(role: str | None) -> list[tuple[int, int, int, bool, int]]:
    """All ways to take one turn: state before, state after, cost, whether it merges, and the role inserted first or 0."""
    said = ROLES.index(role) if role in ROLES[1:] else START
    steps = [(state, state, MERGE_COST + RELABEL_COST * (said != state), True, 0) for state in (SYSTEM, USER, ASSISTANT)]
    for state, following in FOLLOWS.items():
        for new in following:
            steps.append((state, new, RELABEL_COST * (said != new), False, 0))
            steps += [(state, after, INSERT_COST + RELABEL_COST * (said != after), False, new) for after in FOLLOWS[new]]
    return steps


STEPS = {role: _steps(role) for role in (*ROLES[1:], None)}
# What it takes to end in each state: a user turn still gets an answer, and other ends get a whole exchange.
END_COSTS = {START: 0, SYSTEM: 2 * INSERT_COST, USER: INSERT_COST, ASSISTANT: 0}
END_INSERTS = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
FAR = 1 << 40


def chunk_costs(roles: list[str | None]) -> np.ndarray:
    """The least cost from each state to each other through these turns."""
    costs = np.where(np.eye(4, dtype=bool), 0, FAR)
    for role in roles:
        after = np.full((4, 4), FAR)
        for state, new, cost, _, _ in STEPS.get(role, STEPS[None]):
            after[:, new] = np.minimum(after[:, new], costs[:, state] + cost)
        costs = after
    return costs


def chunk_path(roles: list[str | None], entry: int, leave: int) -> list[tuple[int, int, int, bool, int]]:
    """The cheapest steps through these turns between two states; the first listed wins ties."""
    costs, taken = {entry: 0}, []
    for role in roles:
        best: dict[int, tuple[int, tuple]] = {}
        for step in STEPS.get(role, STEPS[None]):
            cost = costs.get(step[0], FAR) + step[2]
            if cost < best.get(step[1], (FAR,))[0]:
                best[step[1]] = (cost, step)
        costs = {state: cost for state, (cost, _) in best.items()}
        taken.append(best)
    path = []
    for best in reversed(taken):
        path.append(best[leave][1])
        leave = path[-1][0]
    return path[::-1]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """Runs of sorted rows that belong to one chunk."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, turns in groupby(rows, key=lambda row: (row["conv_id"], row["chunk"])):
        yield key, list(turns)


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before and after each chunk on the cheapest way through a conversation."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, chunks in groupby(rows, key=lambda row: row["conv_id"]):
        chunks = list(chunks)
        reach = [np.array([0, FAR, FAR, FAR])]
        for chunk in chunks:
            reach.append((reach[-1][:, None] + np.reshape(chunk["costs"], (4, 4))).min(axis=0))
        state = int((reach[-1] + [END_COSTS[s] for s in range(4)]).argmin())
        out = []
        for k in reversed(range(len(chunks))):
            entry = int((reach[k] + np.reshape(chunks[k]["costs"], (4, 4))[:, state]).argmin())
            out.append({"conv_id": conv_id, "chunk": chunks[k]["chunk"], "entry": entry, "leave": state, "last": k == len(chunks) - 1})
            state = entry
        yield pa.RecordBatch.from_pylist(out, _STATES)


_COSTS = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("costs", pa.list_(pa.int64()))])
_STATES = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("last", pa.bool_())])
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("new_role", pa.string()), ("merged", pa.bool_()),
                       ("inserted", pa.string()), ("cost", pa.int32()), ("rendered", pa.string())])


def _costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conv_id, chunk), turns in _chunks(batches):
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, "chunk": chunk, "costs": chunk_costs([t["role"] for t in turns]).ravel()}], _COSTS)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, turns in _chunks(batches):
        out = []
        path = chunk_path([t["role"] for t in turns], turns[0]["entry"], turns[0]["leave"])
        for k, (turn, (before, state, cost, merged, inserted)) in enumerate(zip(turns, path)):
            text = "\n" if merged else CLOSE * (before != START)
            if inserted:
                text += OPEN.format(ROLES[inserted]) + CLOSE
            text += ("" if merged else OPEN.format(ROLES[state])) + (turn["text"] or "")
            if turn["last"] and k == len(turns) - 1:
                text += CLOSE + "".join(OPEN.format(ROLES[r]) + CLOSE for r in END_INSERTS[state])
                cost += END_COSTS[state]
            out.append({"conv_id": turn["conv_id"], "turn": turn["turn"], "role": turn["role"], "new_role": ROLES[state], "merged": merged,
                        "inserted": ROLES[inserted] or None, "cost": cost, "rendered": text})
        yield pa.RecordBatch.from_pylist(out, _REPAIRED)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest legal reading of every conversation, one row per turn.

    Joining ``rendered`` in turn order gives the repaired conversation's text.  ``new_role``
    is the turn's role in it, ``merged`` says that the turn continues the one before it,
    ``inserted`` names an empty turn put before it, and the costs of a conversation's turns add
    up to the least possible.  Turns of equal number are ordered by role and text, null first;
    repeated turns are turns like others.  A null or unknown role always has to be relabelled, a
    null text is empty, and rows with a null ``conv_id`` are one conversation.  Other
    columns are ignored.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.floor(F.col("turn") / CHUNK_TURNS).cast("long").alias("chunk"),
        F.col("turn").cast("long"), "role", "text")
    keys, order = ["conv_id", "chunk"], ["conv_id", "chunk", "turn", "role", "text"]
    costs = turns.repartition(*keys).sortWithinPartitions(*order).mapInArrow(_costs, "conv_id long, chunk long, costs array<long>")
    states = (costs.repartition("conv_id").sortWithinPartitions(*keys)
              .mapInArrow(_states, "conv_id long, chunk long, entry int, leave int, last boolean")
              .withColumnsRenamed({"conv_id": "_conv", "chunk": "_chunk"}))
    return (turns.join(states, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("chunk").eqNullSafe(F.col("_chunk")))
            .repartition(*keys).sortWithinPartitions(*order).mapInArrow(_render, REPAIRED_SCHEMA))


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations of the folder, repaired and rendered."""
    return repair_conversations(read_table(spark, tables_dir, "conversations"))
