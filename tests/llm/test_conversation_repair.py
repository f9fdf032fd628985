"""Conversation repair against a plain search for the cheapest edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from barsignals.llm.conversation_repair import edited_turns, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def made_up(count: int) -> list[tuple]:
    picks = random.Random(7)
    rows = [(-1, None, None, None, "x"), (-2, 5, "user", "Hi.", "x"), (-2, None, "tool", "Out.", "x")]
    rows += [(-3, turn, "", "Nobody.", "x") for turn in range(2)]
    for conv in range(count):
        for turn in range(picks.randrange(1, 8)):
            role = picks.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            text = picks.choice(["Yes.", "No!", "Cut", "", " \t", None, "Why?\n", f"T{turn}.", f"U{turn}!"])
            rows += [(conv, picks.choice([turn, turn, turn + 3, None]), role, text, "x")] * picks.choice([1, 1, 1, 2])
    return rows


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    seen, faults = set(), []
    for role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append(
            "blank" if not last else "duplicate" if (role, text) in seen
            else "truncated" if last[0] not in ".!?" else ""
        )
        seen.add((role, text))
    return faults


def cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[str]]:
    """The first repair by cost and then by edits, tried out one after the other."""
    queue = [(0, "", 0, "", [])]
    tried = set()
    while queue:
        cost, audit, at, initials, kept = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        if (at, initials[-1:], bool(initials)) in tried or not re.fullmatch("s?(ua)*u?", initials):
            continue
        tried.add((at, initials[-1:], bool(initials)))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, initials + role[0], [*kept, f"{role}:"]))
        if at < len(turns):
            (role, text), more = turns[at], 3 * (faults[at] == "truncated")
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, initials, kept))
            if faults[at] in ("", "truncated"):
                heapq.heappush(
                    queue, (cost + more, audit + "K", at + 1, initials + role[:1], [*kept, f"{role}:{text}"])
                )
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (
                        cost + more + 3, audit + "R", at + 1, initials + other[0], [*kept, f"{other}:{text}"]
                    ))


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))


def test_reports_match_a_plain_search(spark):
    rows = made_up(300)
    asked = spark.createDataFrame([(i,) for i in {r[0] for r in rows} | {10_000}], "conv_id long")
    found = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA), asked).collect()}
    assert len(found) == 304
    for conv in found:
        mine = in_order([r for r in rows if r[0] == conv])
        turns = [(" " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in mine]
        numbers = {r[1] for r in mine} - {None}
        faults = faults_of(turns)
        cost, audit, kept = cheapest(turns, faults)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert tuple(found[conv]) == (
            conv,
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs),
            cost,
            audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest(),
        )


def test_edited_turns_of_a_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Part {i}. " + "x" * 2000 + ".", None) for i in range(9000)]
    del rows[500]
    found = edited_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    edits = "".join(r.edit for r in found)
    assert edits == "K" * 500 + "I" + "K" * 8499
    assert [r.role for r in found] == ["user", "assistant"] * 4500
    assert all(r.text.startswith("Part") for r in found if r.edit == "K")


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_reports(empty, empty).count() == 0
    assert edited_turns(empty).count() == 0
