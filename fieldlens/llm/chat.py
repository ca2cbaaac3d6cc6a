"""Repairs the order of roles in chat transcripts and renders them for training.

A chat template needs an optional system turn and then user and assistant in turn,
ending with the assistant.  Recorded transcripts break that order.  For each one the
cheapest repair is found by dynamic programming over the role of the last turn, from
three kinds of change: merge a turn into the one before, give a turn another role, or
insert an empty turn.

A transcript may be longer than a task can hold.  Its turns are cut into blocks; a block
acts on the role before it as a small matrix of costs, and the matrices of a
transcript, combined in order, tell each block the roles at its ends.  Then all blocks
are repaired independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from fieldlens.session import scratch_path

#: States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = ["", "system", "user", "assistant"]
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
#: Turn numbers per block.
BLOCK = 256

#: Roles of the empty turns needed between a state and the next turn's role; what is
#: missing here is not allowed.
BETWEEN: dict[tuple[int, int], tuple[int, ...]] = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (ASSISTANT, USER): (),
}
#: Roles of the empty turns that complete a transcript.
CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def _step(role: int | None) -> np.ndarray:
    """Costs from each state to each next state for a turn of ``role`` (None: unknown)."""
    cost = np.full((4, 4), np.inf)
    for state in range(4):
        for label in (SYSTEM, USER, ASSISTANT):
            relabel = 0 if label == role else RELABEL
            if state == label:
                cost[state, label] = relabel + MERGE
            elif (state, label) in BETWEEN:
                cost[state, label] = relabel + INSERT * len(BETWEEN[state, label])
    return cost


_STEPS = {role: _step(role) for role in (None, SYSTEM, USER, ASSISTANT)}


def block_costs(roles: list[int | None]) -> np.ndarray:
    """Least cost of repairing the turns, from each state before to each state after."""
    total = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _STEPS[role]).min(axis=1)
    return total


def repair(roles: list[int | None], before: int = START, after: int | None = None) -> tuple[float, list[int]]:
    """Cheapest cost and the role of every turn; ``after`` fixes the last state.

    Without ``after`` the transcript ends here, and completing it counts.  Of equally
    cheap repairs the one with the lower role numbers at the end is taken.
    """
    cost = np.full(4, np.inf)
    cost[before] = 0
    back = []
    for role in roles:
        reach = cost[:, None] + _STEPS[role]
        back.append(reach.argmin(axis=0))
        cost = reach.min(axis=0)
    if after is None:
        cost = cost + [INSERT * len(CLOSING[state]) for state in range(4)]
        after = int(cost.argmin())
    labels, state = [], after
    for came in reversed(back):
        labels.append(state)
        state = int(came[state])
    return float(cost[after]), labels[::-1]


def render(labels: list[int], texts: list[str], before: int = START, last: bool = True) -> str:
    """The repaired turns in chat markup; ``last`` completes the transcript."""
    out, state = [], before

    def turn(role: int) -> None:
        nonlocal state
        if state != START:
            out.append("<|im_end|>\n")
        out.append(f"<|im_start|>{NAMES[role]}\n")
        state = role

    for label, text in zip(labels, texts, strict=True):
        if state == label:
            out.append("\n" + text)
            continue
        for role in (*BETWEEN[state, label], label):
            turn(role)
        out.append(text)
    if last:
        for role in CLOSING[state]:
            turn(role)
        if state != START:
            out.append("<|im_end|>\n")
    return "".join(out)


def _codes(turns) -> list[int | None]:
    return [ROLES.get((turn["role"] or "").strip().lower()) for turn in turns]


def _block_ends(blocks: DataFrame) -> DataFrame:
    """The states ``before`` and ``after`` each block of transcripts with several blocks."""
    many = blocks.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select(
        F.col("conv").alias("c"))
    schema = blocks.select("conv", "block").schema

    def costs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            table = [block_costs(_codes(turns)).ravel().tolist() for turns in frame.pop("turns")]
            yield frame.assign(costs=table)

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                cost, back = np.array([0, np.inf, np.inf, np.inf]), []
                for block in row.blocks:
                    reach = cost[:, None] + np.array(block["costs"]).reshape(4, 4)
                    back.append(reach.argmin(axis=0))
                    cost = reach.min(axis=0)
                state = int((cost + [INSERT * len(CLOSING[s]) for s in range(4)]).argmin())
                states = [state]
                for came in reversed(back):
                    state = int(came[state])
                    states.append(state)
                states.reverse()
                n = len(row.blocks)
                yield pd.DataFrame({"conv": [row.conv] * n, "block": [b["block"] for b in row.blocks],
                                    "before": states[:-1], "after": states[1:],
                                    "last": [False] * (n - 1) + [True]})

    long = blocks.join(many, F.col("conv").eqNullSafe(F.col("c")), "left_semi")
    parts = long.mapInPandas(costs, StructType([*schema, StructField("costs", ArrayType(DoubleType()))]))
    # Sixteen numbers for every BLOCK turns of a transcript.
    rows = parts.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
    return rows.mapInPandas(choose, StructType([
        *schema, StructField("before", IntegerType()), StructField("after", IntegerType()),
        StructField("last", BooleanType())]))


def repair_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows ``(conversation, part, n_turns, n_relabelled, n_merged, roles, text)``.

    ``text`` is the repaired transcript in chat markup.  A transcript has one row, or
    one for every ``BLOCK`` turn numbers if it has more; their texts follow each other
    in the order of ``part``.  Turns go by number, then role and text; rows that repeat
    all three count once.  A null turn number comes first, a null or unknown role may
    take any role, a null text is empty, and rows without a conversation id form one
    conversation.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "chat-blocks")
    turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                 F.col(role_col).alias("role"), F.col(text_col).alias("text")).withColumn(
        "block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1)).cast("long")).groupBy(
        "conv", "block").agg(F.array_distinct(F.sort_array(F.collect_list(
            F.struct("turn", "role", "text")))).alias("turns")).write.parquet(path)
    blocks = spark.read.parquet(path)
    ends = _block_ends(blocks).withColumnRenamed("conv", "c").withColumnRenamed("block", "b")
    placed = blocks.join(ends, F.col("conv").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")),
                         "left").select("conv", "block", "turns", "before", "after", "last")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples():
                codes, alone = _codes(row.turns), pd.isna(row.before)
                before = START if alone else int(row.before)
                last = bool(alone or row.last)
                _, labels = repair(codes, before, None if alone else int(row.after))
                text = render(labels, [turn["text"] or "" for turn in row.turns], before, last)
                merged = sum(a == b for a, b in zip([before, *labels], labels, strict=False))
                rows.append((row.conv, row.block, len(codes),
                             sum(a != b for a, b in zip(codes, labels, strict=True)), merged,
                             [NAMES[label] for label in labels], text))
            yield pd.DataFrame(rows, columns=[conv_col, "part", "n_turns", "n_relabelled", "n_merged",
                                              "roles", "text"])

    conv = StructField(conv_col, blocks.schema["conv"].dataType)
    return placed.mapInPandas(run, StructType([
        conv, StructField("part", LongType()), StructField("n_turns", IntegerType()),
        StructField("n_relabelled", IntegerType()), StructField("n_merged", IntegerType()),
        StructField("roles", ArrayType(StringType())), StructField("text", StringType())]))
