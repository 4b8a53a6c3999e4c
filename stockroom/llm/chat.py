"""Chat formatting: repair the roles of conversations at least cost, then render them.

A legal conversation may begin with a system turn; then user and assistant take turns,
the user first. Where the given roles break this, a turn can join the one before it, get
another role, or have an empty turn put before it. Each has a price, and dynamic
programming over the legal sequences finds the cheapest repair of the whole conversation.

The cost of a stretch of turns, from each last role before it to each last role in it, is
a small matrix, and the matrices of neighbouring stretches combine. So a conversation of
any length can lie in several tasks: each sums up its stretch, the few matrices at the
borders are combined, and each task then repairs its own stretch.

Roles are read without regard to case and blanks, with common other names. A null or
unknown role fits user and assistant alike for a small price. Null texts are empty turns.
Turns are ordered by number, null last, then text; repeated rows are turns like others.
Turns without a conversation id form one conversation. Ties prefer the role first in `ROLES`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stockroom.session import ensure_checkpoint_dir

ROLES = ["system", "user", "assistant"]
OTHER_NAMES = {"human": "user", "prompter": "user", "customer": "user", "gpt": "assistant", "bot": "assistant",
               "model": "assistant", "ai": "assistant", "developer": "system"}
MERGE, RELABEL, GUESS, INSERT = 1.0, 5.0, 0.5, 2.0
OPEN, CLOSE, JOIN = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"

START = len(ROLES)  # the state before the first turn
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}  # which roles may follow


def _links() -> tuple[np.ndarray, dict[tuple[int, int], tuple[int, ...] | None]]:
    """Cost to go from each last role to the next turn's, and how: empty turns to put in, or None to merge."""
    cost = np.full((START + 1, START), np.inf)
    way: dict[tuple[int, int], tuple[int, ...] | None] = {}
    for s in range(START + 1):
        paths = [((), s)]
        while paths:
            path, last = paths.pop(0)
            for q in NEXT[last]:
                price = INSERT * len(path)
                if price < cost[s, q]:
                    cost[s, q], way[s, q] = price, path
                    paths.append(((*path, q), q))
        if s < START and cost[s, s] > MERGE:
            cost[s, s], way[s, s] = MERGE, None
    return cost, way


LINK, WAY = _links()


def role_number(role: str | None) -> int:
    name = (role or "").strip().lower()
    name = OTHER_NAMES.get(name, name)
    return ROLES.index(name) if name in ROLES else -1


def turn_cost(role: int) -> np.ndarray:
    """Cost (last role, role taken) of one turn that carries ``role``; -1 stands for an unknown one."""
    label = np.full(START, RELABEL)
    if role < 0:
        label[:] = [RELABEL, GUESS, GUESS]
    else:
        label[role] = 0.0
    return LINK + label


COST = {r: turn_cost(r) for r in range(-1, START)}


def stretch_cost(roles: Iterable[int]) -> np.ndarray:
    """Least cost from each state before a stretch of turns to each last role in it."""
    total = None
    for role in roles:
        step = COST[role]
        total = step if total is None else (total[:, :, None] + step[None, :START, :]).min(axis=1)
    return total


def repair(roles: list[int], first: int = START, last: int | None = None) -> list[int]:
    """The cheapest legal role of each turn, from the state ``first`` on, ending in role ``last`` if given."""
    value, back = COST[roles[0]][first], []
    for role in roles[1:]:
        every = value[:, None] + COST[role][:START]
        back.append(every.argmin(axis=0))
        value = every.min(axis=0)
    taken = [int(value.argmin()) if last is None else last]
    for step in reversed(back):
        taken.append(int(step[taken[-1]]))
    return taken[::-1]


def render(before: int, role: int, text: str | None, final: bool) -> tuple[str, str]:
    """The piece a turn adds to its conversation, and what was done. Control marks inside a text are broken up."""
    way = WAY[before, role]
    close = "" if before == START else CLOSE
    if way is None:
        piece, done = JOIN, "merged"
    else:
        piece = close + "".join(OPEN.format(ROLES[r]) + CLOSE for r in way) + OPEN.format(ROLES[role])
        done = "inserted" if way else "kept"
    return piece + (text or "").replace("<|", "< |") + (CLOSE if final else ""), done


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Neighbouring rows of one conversation, as far as it lies in this task."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["conv"] != row["conv"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def border_states(known: list[tuple[int, object, np.ndarray]]) -> dict[int, dict[object, tuple[int, int, bool]]]:
    """For conversations that lie in several tasks: role before the stretch, role at its end, whether it goes on.

    ``known`` has the task, conversation and cost matrix of every stretch at a task's
    border, in order. The result is by task and conversation.
    """
    found: dict[int, dict[object, tuple[int, int, bool]]] = {}
    at = 0
    while at < len(known):
        end = at + 1
        while end < len(known) and known[end][1] == known[at][1]:
            end += 1
        if end - at > 1:
            value, back = known[at][2][START], []
            for _, _, cost in known[at + 1:end]:
                every = value[:, None] + cost[:START]
                back.append(every.argmin(axis=0))
                value = every.min(axis=0)
            states = [int(value.argmin())]
            for step in reversed(back):
                states.append(int(step[states[-1]]))
            states = [START, *states[::-1]]
            for k, (part, conv, _) in enumerate(known[at:end]):
                found.setdefault(part, {})[conv] = (states[k], states[k + 1], at + k + 1 < end)
        at = end
    return found


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per turn: its ids, ``position``, the repaired ``role``, ``action`` and the ``rendered`` piece.

    The pieces of a conversation in order of ``position`` make up its rendered text; they
    stay apart because a conversation may be longer than one row can hold. ``action`` is
    kept, relabelled, merged (into the turn before) or inserted (an empty turn before this one).
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    order = [F.col("conv").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("text"), F.col("role")]
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept, so that both passes see the same stretches in the same tasks.
    fixed = rows.repartitionByRange(number, *order).sortWithinPartitions(*order).checkpoint()
    placed = fixed.withColumns({"part": F.spark_partition_id(), "position": F.monotonically_increasing_id()})
    costs = T.StructType([T.StructField("part", T.IntegerType()), rows.schema["conv"],
                          T.StructField("cost", T.ArrayType(T.DoubleType()))])
    cost_schema = to_arrow_schema(costs)

    def borders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cost matrices of a task's first and last conversation."""
        found: list[dict] = []
        for chat in _conversations(batches):
            cost = stretch_cost(role_number(r["role"]) for r in chat)
            found = [*found[:1], {"part": chat[0]["part"], "conv": chat[0]["conv"], "cost": cost.ravel().tolist()}]
        if found:
            yield pa.RecordBatch.from_pylist(found, cost_schema)

    # Two rows per task at most.
    known = placed.select("part", "conv", "role").mapInArrow(borders, costs).collect()
    known.sort(key=lambda r: r["part"])
    states = border_states([(r["part"], r["conv"], np.array(r["cost"]).reshape(START + 1, START)) for r in known])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[dict] = []
        for chat in _conversations(batches):
            before, last, goes_on = states.get(chat[0]["part"], {}).get(chat[0]["conv"], (START, None, False))
            given = [role_number(r["role"]) for r in chat]
            for row, had, role in zip(chat, given, repair(given, before, last), strict=True):
                piece, done = render(before, role, row["text"], row is chat[-1] and not goes_on)
                action = "relabelled" if role != had and done == "kept" else done
                made.append({**row, "role": ROLES[role], "action": action, "rendered": piece})
                before = role
            if len(made) > 5000:
                yield pa.RecordBatch.from_pylist(made, schema)
                made = []
        if made:
            yield pa.RecordBatch.from_pylist(made, schema)

    result = T.StructType([rows.schema["conv"], rows.schema["turn"], T.StructField("position", T.LongType()),
                           *[T.StructField(n, T.StringType()) for n in ("role", "action", "rendered")]])
    schema = to_arrow_schema(result)
    return placed.mapInArrow(work, result).withColumnsRenamed({"conv": conv_col, "turn": turn_col})
