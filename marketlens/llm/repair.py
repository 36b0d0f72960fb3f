"""Repair conversations whose turns were lost, emptied, cut off, repeated or given the wrong role.

A sound conversation has an optional system turn, then user and assistant in turn, the
assistant last. The cheapest edits that lead there are found by dynamic programming over
four states: nothing yet, after a system, a user and an assistant turn. A turn matters
only by its role and fault, so it is one symbol, and a symbol is a min-plus matrix of what
moving from state to state costs. Runs of equal symbols are crossed at once by cached
binary powers of their matrix; the edits are then read off from the front.

Turns are put in order by a sort over all tasks, and a long conversation is spread over
many of them. Only its symbols, one character a turn, come together for the search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5  # Added for a turn that is cut off and not deleted.
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
# One symbol a turn: the role's initial (x: any other), as a capital if the turn is cut off;
# turns that must go are written as digits.
MUST_GO = {"s": "1", "u": "2", "a": "3", "x": "4"}
ROLE_OF = {symbol: role for role in MUST_GO for symbol in (role, role.upper(), MUST_GO[role])}
# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant. The role that an edit may give next.
NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
# What is still to be paid after the last turn: missing turns are inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
STATES = range(4)
ROWS_PER_STRETCH_BITS = 16
RUN = re.compile(r"(.)\1{0,4095}")


def choices(symbol: str, state: int) -> list[tuple[str, int, int, str]]:
    """Edits of one turn as (letter, cost, next state, role given), in order of their letters."""
    found = [("D", DELETE, state, "")]
    if not symbol.isdigit():
        role, extra = ROLE_OF[symbol], TRUNCATED if symbol.isupper() else 0
        if role == "s" and state == 0:
            found.append(("K", KEEP + extra, 1, role))
        elif role == NEXT[state][0]:
            found.append(("K", KEEP + extra, NEXT[state][1], role))
        found.append(("R", REROLE + extra, NEXT[state][1], NEXT[state][0]))
    return found


def _times(matrix: tuple, costs: tuple) -> tuple:
    return tuple(min(step + cost for step, cost in zip(row, costs)) for row in matrix)


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple:
    """Least costs from state to state over 2**k turns of one symbol, turns inserted before each included."""
    if k:
        half = _power(symbol, k - 1)
        columns = [_times(half, column) for column in zip(*half)]
        return tuple(zip(*columns))
    rows = []
    for state in STATES:
        costs, inserted = [1 << 40] * 4, 0
        for _ in range(3):  # Nothing, one or two turns inserted first.
            for _, cost, target, _ in choices(symbol, state):
                costs[target] = min(costs[target], inserted + cost)
            state, inserted = NEXT[state][1], inserted + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


def _before(symbol: str, turns: int, after: tuple) -> tuple:
    """Least costs to the end before ``turns`` turns of one symbol, given those after them."""
    for k in range(turns.bit_length()):
        if turns >> k & 1:
            after = _times(_power(symbol, k), after)
    return after


def plan(symbols: str) -> tuple[list[str], int]:
    """The cheapest edits of each turn and their cost; of equally cheap ones the least in ASCII order.

    A turn's edits are letters, each followed by the role that it gives: turns
    inserted before (I), then D (delete), K (keep) or R (rerole). The last turn's also
    hold what is inserted at the end.
    """
    runs = [(m[1], len(m[0])) for m in RUN.finditer(symbols)]
    ends = [AT_END]
    for symbol, turns in reversed(runs):
        ends.append(_before(symbol, turns, ends[-1]))
    total = ends.pop()[0]
    edits, state = [], 0
    for symbol, turns in runs:
        inside = [ends.pop()]
        for _ in range(turns):
            inside.append(_before(symbol, 1, inside[-1]))
        while len(inside) > 1:
            due, after, own = inside.pop(), inside[-1], ""
            while True:
                options = [o for o in choices(symbol, state) if o[1] + after[o[2]] == due[state]]
                role, target = NEXT[state]
                if due[state] == INSERT + due[target] and not (options and options[0][0] == "D"):
                    own, state = f"{own}I{role}", target
                    continue
                letter, _, state, role = options[0]
                edits.append(f"{own}{letter}{role}")
                break
    while edits and AT_END[state]:
        role, state = NEXT[state]
        edits[-1] += f"I{role}"
    return edits, total


def _planned(stretches: Column) -> Column:
    """Plans for whole conversations, each given as the symbols of its stretches; a stretch's edits are one string."""

    @F.pandas_udf("edits array<string>, cost long, illegal long")
    def planned(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for parts in conversations:
            symbols = "".join(parts)
            edits, cost = plan(symbols)
            roles = "".join(map(ROLE_OF.get, symbols))
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
            joined, at = [], 0
            for part in parts:
                joined.append(" ".join(edits[at : at + len(part)]))
                at += len(part)
            rows.append((joined, cost, illegal))
        return pd.DataFrame(rows, columns=["edits", "cost", "illegal"])

    return planned(stretches)


def _fault(text: Column, seen: Column) -> Column:
    visible = r"[^\x20\x09-\x0D]"
    return (
        F.when(~text.rlike(visible), "blank").when(seen, "duplicate")
        .when(text.rlike(r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none")
    )


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, fault and ``place``, which numbers all turns in order.

    Turns without a number come first; ties follow role and text. The fault is the
    first that holds: blank, duplicate (role and text came earlier in the
    conversation), truncated (no closing mark at the end), or none.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = saved(
        rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
    )
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    return rows.join(first, "place", "left").withColumn("fault", _fault(F.col("text"), F.col("first").isNull())).drop("first")


def plan_repairs(placed: DataFrame) -> DataFrame:
    """Per conversation of ``placed`` (see :func:`in_order`): conv_id, firsts, edits, cost, illegal.

    The conversation is cut into stretches; ``firsts`` has the place of each one's first
    turn and ``edits`` the edits of its turns, as in :func:`plan`, joined by spaces.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    gone = F.translate(role, "".join(MUST_GO), "".join(MUST_GO.values()))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), gone).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    stretches = (
        placed.select("conv_id", "place", symbol.alias("symbol"))
        .groupBy("conv_id", F.shiftright("place", ROWS_PER_STRETCH_BITS))
        .agg(F.min("place").alias("first"), F.expr("listagg(symbol) WITHIN GROUP (ORDER BY place)").alias("symbols"))
    )
    whole = stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "symbols"))).alias("s"))
    return whole.select("conv_id", F.col("s.first").alias("firsts"), _planned("s.symbols").alias("p")).select("conv_id", "firsts", "p.*")


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, step, role, text; inserted turns have an empty text.

    Turns follow each other by place, then step.
    """
    stretch = plans.select(F.explode(F.arrays_zip("firsts", "edits")).alias("s"))
    turn = stretch.select("s.firsts", F.posexplode(F.split("s.edits", " ")).alias("at", "edits"))
    steps = turn.select((F.col("firsts") + F.col("at")).alias("place"), F.posexplode(F.regexp_extract_all("edits", F.lit("[IKR][sua]"), F.lit(0))).alias("step", "edit"))
    letter, given = F.substring("edit", 1, 1), F.substring("edit", 2, 1)
    new_role = F.when(given == "u", ROLES["u"]).otherwise(ROLES["a"])
    return placed.join(steps, "place").select(
        "conv_id", "place", "step", F.when(letter == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(letter == "I", "").otherwise(F.col("text")).alias("text"),
    )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per conversation over its turns, which come in order, without holding them."""
    names = ["conv_id", "repaired_sha256"]
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if conv_id == current:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(line.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its cheapest repair does.

    ``turns`` has conv_id, turn, role, text; nulls in role and text are empty, rows
    without conv_id are left out, repeated rows are turns of their own and other
    columns are ignored. One row per different conv_id of ``conversations``; one without
    turns has zeros, an empty audit and the hash of an empty text.
    """
    placed = saved(in_order(turns))
    plans = saved(plan_repairs(placed))
    faults = ("blank", "duplicate", "truncated")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = placed.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in faults])
    lines = repaired_turns(placed, plans).select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    hashes = (
        lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
        .mapInArrow(_hashed, "conv_id long, repaired_sha256 string")
    )
    audit = F.translate(F.array_join("edits", ""), "sua ", "")
    repairs = plans.select("conv_id", "illegal", "cost", audit.alias("audit"))
    numbers = ("gaps", *faults, "illegal", "cost")
    return (
        conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        .join(counts, "conv_id", "left").join(repairs, "conv_id", "left").join(hashes, "conv_id", "left")
        .select(
            "conv_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
