"""Find faults in the structure of conversations and repair them with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Each turn is kept, given another role or deleted, and turns without
text may be inserted. A chain of such edits is one whole number: its high digits are the
cost, and each low digit names an edit, first edit first and zeros at the end. So the
smaller of two numbers is the cheaper chain or, at equal cost, the one whose letters
come first, and plain minima over the turns, from last to first, decide everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What comes before a turn, and what comes after it if the first letter of its role is the given one.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
#: The role that a turn is given, or inserted with, after each of these.
GIVEN = {"": "user", "s": "user", "u": "assistant", "a": "user"}
ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Edits by digit: delete, insert, keep, give a role. The order is that of their letters.
_LETTERS = " DIKR"
_DIGIT = 3
_SPACE = " \t\n\r\x0b\x0c"
RESULT = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: 'blank', 'duplicate' of an earlier one, 'truncated' before its end, or ''."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def cheapest_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound: K keep, R give a role, D delete, I insert."""
    # Two turns at most are worth inserting at one place.
    bits = _DIGIT * (3 * len(roles) + 2)
    edits = (1 << bits) - 1

    def before(letter: str, cost: int, rest: int) -> int:
        """The chain ``rest`` after one more edit."""
        return (rest >> bits) + cost << bits | _LETTERS.index(letter) << bits - _DIGIT | (rest & edits) >> _DIGIT

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        inserted = best
        for _ in range(2):
            inserted = {state: min(best[state], before("I", INSERT_COST, inserted[GIVEN[state][0]])) for state in best}
        return inserted

    impossible = 1 << bits + 64
    best = with_inserts({"": 0, "s": impossible, "u": impossible, "a": 0})
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        stays = TRUNCATED_COST if fault == "truncated" else 0
        rows = {}
        for state in best:
            rows[state] = before("D", DELETE_COST, best[state])
            if fault not in ("blank", "duplicate"):
                rows[state] = min(rows[state], before("R", ROLE_COST + stays, best[GIVEN[state][0]]))
                if (state, role[:1]) in NEXT:
                    rows[state] = min(rows[state], before("K", stays, best[NEXT[state, role[:1]]]))
        best = with_inserts(rows)
    return best[""] >> bits, "".join(_LETTERS[best[""] >> at & 7] for at in range(bits - _DIGIT, -1, -_DIGIT)).rstrip()


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits named by ``audit``."""
    left, state, out = iter(turns), "", []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        out.append((role if letter == "K" else GIVEN[state], text))
        state = out[-1][0][0]
    return out


def _examine(turns: list[dict]) -> tuple:
    """Everything that is reported of one conversation."""
    numbers = {t["turn"] for t in turns} - {None}
    texts = [(t["role"], t["text"]) for t in turns]
    faults = find_faults(texts)
    illegal = sum((one[:1], other[:1]) not in {("s", "u"), ("u", "a"), ("a", "u")} for (one, _), (other, _) in pairwise(texts))
    cost, audit = cheapest_edits([role for role, _ in texts], faults)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            [{"role": role, "text": text} for role, text in apply_edits(texts, audit)])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its faults and its repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with
    that fault, and ``illegal`` the neighbours whose roles don't follow each other. ``cost`` and
    ``audit`` are those of the cheapest edits, and ``repaired`` holds the turns after them.

    Turns are ordered by ``turn`` (NULL first), then role and text. A NULL role or text counts as
    empty, and an empty role fits nowhere. NULL ids form one conversation. Repeated rows are duplicates.
    Ids of ``conversations`` are reported even if they have no turns. Other columns are
    ignored. A conversation is one row of the result, so its turns meet in one task.
    """
    row = F.struct(F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    rows = turns.select(F.col(conv_id).alias("conv_id"), row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).alias("conv_id")), allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    schema = pa.schema([("gaps", pa.int64()), *((name, pa.int64()) for name in RESULT[2:7]), ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [dict(zip(schema.names, _examine(turns), strict=True)) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.RecordBatch.from_pylist(found, schema).columns], list(RESULT))

    kind = rows.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in RESULT[1:7])
    return grouped.mapInArrow(examine, f"conv_id {kind}, {numbers}, audit string, repaired array<struct<role: string, text: string>>")


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """The report with a digest of the repaired turns, one line ``role:text`` each, in place of them."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select(*RESULT[:-1], F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
