"""Cheapest repair of damaged conversations.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. `repair_conversations` finds the cheapest edits that make one of each
conversation: every turn is kept, given another role or deleted, and empty turns are
inserted where a partner is missing.

The search is Knuth's lightest-derivation algorithm. An item says that the first `row`
turns are repaired and which role came last; each edit derives one item from another and
adds to its cost and its audit trail. Items leave the agenda in order of cost, so the
first complete one is the best, and an item is never opened twice. Only a short string of
roles and faults per conversation reaches Python; texts stay in Spark.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.words import trimmed

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
NAMES = {"u": "user", "a": "assistant"}
# Role initials that may follow the last one; "" is the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
# Turns searched at a time. Longer conversations go on from the best items of the piece before.
PIECE = 512

Items = dict[str, tuple[int, str]]


def lightest(initials: str, faults: str, starts: Items, last_piece: bool) -> Items:
    """Cost and audit of the best derivation of each last role, from those in `starts`, over one piece of turns.

    In the last piece only the best sound conversation is returned. Items are ordered by
    cost, then by turns repaired: an edit without cost repairs one more turn, so what it
    derives comes after what it was derived from. Equal costs are settled by the audit.
    """
    audits = sorted(audit for _, audit in starts.values())
    agenda = [(cost, 0, audits.index(audit), "", role) for role, (cost, audit) in starts.items()]
    heapify(agenda)
    settled: set[tuple[int, str]] = set()
    complete: Items = {}
    while agenda:
        cost, row, start, audit, role = heappop(agenda)
        if (row, role) in settled:
            continue
        settled.add((row, role))
        ended = row == len(initials)
        if ended and not last_piece:
            complete[role] = (cost, audits[start] + audit)
            continue
        if ended and role in ("", "a"):
            return {role: (cost, audits[start] + audit)}
        fresh = FOLLOWING[role][-1]
        heappush(agenda, (cost + INSERT_COST, row, start, audit + "I", fresh))
        if ended:
            continue
        heappush(agenda, (cost + DELETE_COST, row + 1, start, audit + "D", role))
        if faults[row] in "bd":
            continue
        kept = cost + TRUNCATED_COST * (faults[row] == "t")
        heappush(agenda, (kept + REROLE_COST, row + 1, start, audit + "R", fresh))
        if initials[row] in FOLLOWING[role]:
            heappush(agenda, (kept, row + 1, start, audit + "K", initials[row]))
    return complete


@lru_cache(maxsize=50_000)
def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: one of K(eep), R(erole), D(elete) or I(nsert) per edit.

    `initials` holds the first letter of each turn's role, `faults` b(lank), d(uplicate),
    t(runcated) or a dot for each turn. Of equally cheap audits the first in order wins.
    """
    items: Items = {"": (0, "")}
    for at in range(0, max(len(initials), 1), PIECE):
        items = lightest(initials[at : at + PIECE], faults[at : at + PIECE], items, at + PIECE >= len(initials))
    return next(iter(items.values()))


def edited_turns(audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each repaired turn, the turn it comes from (none if inserted) and its new role (none if kept)."""
    edits = audit.replace("D", "")
    has_system = len(edits) % 2
    sources, roles, row, place = [], [], 0, 0
    for edit in audit:
        if edit != "D":
            sources.append(None if edit == "I" else row)
            roles.append(None if edit == "K" else NAMES["ua"[(place - has_system) % 2]])
            place += 1
        row += edit != "I"
    return sources, roles


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIR = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
REPAIR = REPAIR.add("audit", T.StringType()).add("sources", T.ArrayType(T.IntegerType())).add("roles", T.ArrayType(T.StringType()))


@F.pandas_udf(REPAIR)
def repairs(initials: pd.Series, ends: pd.Series, digests: pd.Series) -> pd.DataFrame:
    """Faults and cheapest repair of each conversation, from one letter of role and of ending for each turn."""
    rows = []
    for roles, ending, marks in zip(initials, ends, digests):
        seen: set[int] = set()
        faults = ""
        for end, mark in zip(ending, marks):
            faults += "d" if end != "b" and mark in seen else end
            seen.add(mark)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, audit = cheapest_repair(roles, faults)
        rows.append((*map(faults.count, "bdt"), illegal, cost, audit, *edited_turns(audit)))
    return pd.DataFrame(rows, columns=REPAIR.names)


def repair_conversations(
    conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its repaired `messages`, the `audit` of edits with their `cost`, and its faults.

    Turns are taken in order of turn number, missing numbers first; equal numbers by role
    and text. The first fault of a turn counts: blank, the same role and text as an earlier
    turn (told by a 64-bit hash), or text that ends without one of `.!?`. `illegal` counts
    neighbours whose roles may not follow each other, `gaps` turn numbers that are missing
    in between. A turn without text is blank, one without role can only get a new one or
    go. A missing conversation id is an id of its own. A conversation is held in one row,
    as chat data usually is. Other columns are ignored.
    """
    initial = F.coalesce(F.substring(F.col(role), 1, 1), F.lit(""))
    inner = trimmed(F.col(text))
    end = F.when(inner == "", "b").when(F.right(inner, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    one_turn = F.struct(
        F.col(turn).alias("turn"),
        F.col(role).alias("role"),
        F.col(text).alias("text"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        end.alias("end"),
        F.xxhash64(F.lit(1), F.col(role), F.lit(2), F.col(text)).alias("digest"),
    )
    known = F.filter("turns.turn", lambda t: t.isNotNull())

    def message(edit: Column) -> Column:
        source = F.get("turns", edit["sources"])
        return F.struct(F.coalesce(edit["roles"], source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text"))

    return (
        conversations.groupBy(F.col(conv).alias(conv))
        .agg(F.sort_array(F.collect_list(one_turn)).alias("turns"))
        .withColumn("repair", repairs(F.array_join("turns.initial", ""), F.array_join("turns.end", ""), F.col("turns.digest")))
        .select(
            conv,
            F.coalesce(F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known)), F.lit(0)).cast("long").alias("gaps"),
            *[F.col(f"repair.{name}") for name in (*COUNTS, "audit")],
            F.transform(F.arrays_zip("repair.sources", "repair.roles"), message).alias("messages"),
        )
    )
