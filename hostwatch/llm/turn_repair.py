"""Conversation structure repair: the cheapest edits that give every conversation a valid order of roles.

Valid are an optional system turn and then one or more exchanges of a user and an assistant turn, or no turn at all. A
conversation is aligned to the alternating string of roles of each feasible length (Wagner and Fischer's table of edit
costs). The cheapest alignment so far bounds how far later tables need to stray from the diagonal, and which lengths are
still feasible (Ukkonen's bands). Alignments that cost the same are told apart by their audits: the edits' initials in order.

The table of a long conversation would grow with the square of its turns. So it is cut into pieces of 16 turns, which are
aligned from last to first, each from every role that it may begin with and knowing what the rest costs.

Turns are sorted by conversation and streamed. A task holds some bytes per turn, as the audit itself does, and never
a whole conversation's texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.llm.texts import per_group

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
PIECE_TURNS = 16
#: What may have come before a turn. A conversation may end at the start and after an answer.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MAY_END = (0, inf, inf, 0)
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
OTHER_ROLE = "o"
#: A turn without content, or one that was there before: it has to go.
REJECTED = "-"
FINDINGS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class Repair(NamedTuple):
    """Edits of some turns: the cost of them and of all that follows, their initials, and what came last."""
    cost: float
    audit: str
    end: int


def role_strings(before: int, length: int) -> list[str]:
    """The valid strings of role initials of a length, after what came before."""
    exchanges = "ua" * (length // 2 + 1)
    if before == AFTER_USER:
        return [exchanges[1:length + 1]]
    return [exchanges[:length], "s" + exchanges[:length - 1]] if before == START and length else [exchanges[:length]]


def length_cost(more: int) -> int:
    """The least cost of so many more turns, or fewer."""
    return INSERT * more if more > 0 else -DELETE * more


def kept_cost(turn: str, role: str) -> float:
    """The cost of a turn that stays, in a given role; no other turn can be made a system turn."""
    own = 0 if turn.lower() == role else inf if role == "s" else REROLE
    return own + TRUNCATED * turn.isupper()


def edit_costs(turns: str, roles: str, last: bool, limit: float) -> list[list[float]]:
    """``costs[i][j]`` of turning the turns from ``i`` on into the roles from ``j`` on, where at most ``limit`` is of interest.

    Missing turns are inserted before one that is there, and behind all turns only at a conversation's end.
    """
    n, length = len(turns), len(roles)
    spare = n + length if limit == inf else int(limit - length_cost(length - n)) // (DELETE + INSERT)
    low, high = min(0, length - n) - spare, max(0, length - n) + spare
    costs = [[inf] * (length + 1) for _ in range(n + 1)]
    costs[n][length] = 0
    for i in range(n, -1, -1):
        row = costs[i]
        for j in range(min(length, i + high), max(0, i + low) - 1, -1):
            best = row[j]
            if j < length and roles[j] != "s" and (i < n or last):
                best = min(best, INSERT + row[j + 1])
            if i < n:
                best = min(best, DELETE + costs[i + 1][j])
                if j < length and turns[i] != REJECTED:
                    best = min(best, kept_cost(turns[i], roles[j]) + costs[i + 1][j + 1])
            row[j] = best
    return costs


def least_audit(costs: list[list[float]], turns: str, roles: str) -> str:
    """Of all cheapest ways through the table, the one whose initials come first."""
    i = j = 0
    audit = []
    while i < len(turns) or j < len(roles):
        if i < len(turns) and costs[i][j] == DELETE + costs[i + 1][j]:
            audit.append("D")
        elif j < len(roles) and roles[j] != "s" and costs[i][j] == INSERT + costs[i][j + 1]:
            audit.append("I")
        else:
            audit.append("K" if turns[i].lower() == roles[j] else "R")
        i += audit[-1] != "I"
        j += audit[-1] != "D"
    return "".join(audit)


def nearest(turns: str, before: int, rest: tuple[float, ...], last: bool) -> Repair:
    """The cheapest repair of a piece, over all feasible lengths; ``rest`` is the cost of what follows each end."""
    best = Repair(inf, "", before)
    likely = len(turns) - turns.count(REJECTED)
    for length in sorted(range(2 * len(turns) + 3), key=lambda n: abs(n - likely)):
        for roles in role_strings(before, length):
            end = AFTER[roles[-1]] if roles else before
            limit = best.cost - rest[end] if rest[end] < inf else -1
            if length_cost(length - len(turns)) <= limit:
                costs = edit_costs(turns, roles, last, limit)
                if costs[0][0] <= limit and costs[0][0] < inf:
                    best = min(best, Repair(costs[0][0] + rest[end], least_audit(costs, turns, roles), end))
    return best


@lru_cache(maxsize=100_000)
def align(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; each turn is its role's initial, a capital if its text breaks off."""
    pieces, rest = [], MAY_END
    for at in range((len(turns) - 1) // PIECE_TURNS * PIECE_TURNS, -1, -PIECE_TURNS):
        piece = turns[at:at + PIECE_TURNS]
        pieces.append([nearest(piece, before, rest, last=not pieces) for before in (range(4) if at else (START,))])
        rest = tuple(repair.cost for repair in pieces[-1])
    end, audit = START, []
    for repairs in reversed(pieces):
        audit.append(repairs[end].audit)
        end = repairs[end].end
    return int(rest[START]), "".join(audit)


def _marked(turns: DataFrame) -> DataFrame:
    """The columns that are used, with a digest of the text that settles the order of turns with one number."""
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text", F.md5("text").alias("mark"))


def _judged(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Findings and audit of one conversation."""
    codes, counts, before = bytearray(), Counter(), None
    numbers, low, high = 0, None, None
    for _, turn, initial, fault in turns:
        if turn is not None and turn != high:
            low, high, numbers = turn if low is None else low, turn, numbers + 1
        counts[fault] += 1
        counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        code = REJECTED if fault in ("blank", "duplicate") else initial
        codes += (code.upper() if fault == "truncated" else code).encode()
    counts["gaps"] = high - low + 1 - numbers if numbers else 0
    counts["cost"], audit = align(codes.decode())
    yield *(counts[c] for c in FINDINGS), audit


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the edits that mend it at the least cost.

    ``turns`` have a ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A turn is blank, or a duplicate
    of an earlier one, or truncated if it doesn't end like a sentence; only the first of these counts. Cheapest are the
    edits with the least sum of: 2 for a changed role or an added empty turn, 3 for a deleted one, 1 for a truncated one
    that stays. Blank turns and duplicates always go.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns (those that can't follow the one before), ``cost``, and ``audit``: K, R, D or I for each turn that is
    kept, given a new role, deleted or inserted.

    Turns without a number come first; those that share a number are ordered by role and digest. A NULL text is blank, and a
    NULL role has to change. Turns without a ``conv_id`` are one conversation. No turns give an empty table.
    """
    end = F.coalesce(F.right(F.expr(r"trim(TRAILING ' \t\n\u000B\u000C\r' FROM text)"), F.lit(1)), F.lit(""))
    initial = F.left("role", F.lit(1))
    rows = _marked(turns).select("conv_id", "turn", "role", "mark", end.alias("end"),
                                 F.when(initial.isin(*AFTER), initial).otherwise(OTHER_ROLE).alias("initial"))
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy("turn"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("place") > 1, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("place", place).withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark")
    return per_group(rows.select("conv_id", "turn", "initial", "fault"), ["conv_id"], _judged, {**dict.fromkeys(FINDINGS, pa.int64()), "audit": pa.string()})


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's audit, followed by its turns in order."""
    rows = _marked(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "mark"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")


def _mended(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """``edit``, ``role`` and ``text`` of one conversation's turns after its audit's edits."""
    expected = "u"
    for edit in next(rows)[1]:
        role, text = next(rows)[2:] if edit != "I" else (None, "")
        if edit != "D":
            role = role if edit == "K" else ROLES[expected]
            yield edit, role, text
            expected = "a" if role[0] == "u" else "u"


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations as their ``audits`` mend them: ``conv_id``, ``place`` from 1, ``edit``, ``role`` and ``text``."""
    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((place, *turn) for place, turn in enumerate(_mended(rows), 1))

    return per_group(_with_audits(turns, audits), ["conv_id"], judge,
                     {"place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()})


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` over the lines ``role:text`` of each mended conversation.

    One task reads a conversation's turns, since each step of the hash needs the one before; it holds one batch at a time.
    """
    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = sha256()
        for place, (_, role, text) in enumerate(_mended(rows)):
            total.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        yield total.hexdigest(),

    return per_group(_with_audits(turns, audits), ["conv_id"], judge, {"repaired_sha256": pa.string()})
