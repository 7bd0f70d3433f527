"""Repair of conversations against a search through all edits, on turns made up for the test."""

from __future__ import annotations

import heapq
import random

from ehrspark.llm import repairs

INITIALS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The least (cost, audit) of ``turns``, by trying every edit in order of cost."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(repairs.BLANKS)
        faults.append("x" if not text or turn in seen else "" if text[-1] in ".!?" else "t")
        seen.add(turn)
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, last, kept = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        moves = [(5, "I", at, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            moves.append((2, "D", at + 1, None))
            if faults[at] != "x":
                late = 5 if faults[at] else 0
                moves.append((late, "K", at + 1, turns[at]))
                moves += [(1 + late, "R", at + 1, (r, turns[at][1])) for r in ("user", "assistant")]
        for price, letter, then, turn in moves:
            if turn is None:
                heapq.heappush(waiting, (cost + price, audit + letter, then, last, kept))
            elif turn[0][:1] and turn[0][:1] in INITIALS[last]:
                heapq.heappush(waiting, (cost + price, audit + letter, then, turn[0][:1], (*kept, turn)))


def test_repairs_are_the_cheapest_and_first_ones(spark):
    pick = random.Random(2)
    texts = ["Yes.", "No!", "And then", "Why?  ", " ", "", " ", None]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    made = [(c, None if pick.random() < 0.05 else t, pick.choice(roles), pick.choice(texts), "x")
            for c in range(250) for t in range(pick.randint(1, 9))]
    made += [(None, 3, "user", "Lost.", "x"), (999, 7, "system", "Only this.", "x"), *made[:20]]
    turns = spark.createDataFrame(made, "conv_id long, turn int, role string, text string, signature string").repartition(3)
    found = {r.conv_id: r for r in repairs.repair(turns).collect()}
    assert set(found) == {m[0] for m in made}
    for conv_id, row in found.items():
        own = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x)
                      for c, t, r, x, _ in made if c == conv_id))
        said = [o[2:] for o in own]
        assert (row.cost, row.audit, [tuple(t) for t in row.repaired]) == cheapest(said)
        numbers = {o[1] for o in own if o[0]}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [r[:1] for r, _ in said]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        blank = [not x.strip(repairs.BLANKS) for _, x in said]
        again = [not b and t in said[:i] for i, (t, b) in enumerate(zip(said, blank))]
        assert (row.blank, row.duplicate) == (sum(blank), sum(again))
        assert row.truncated == sum(not b and not a and x.strip(repairs.BLANKS)[-1] not in ".!?"
                                    for (_, x), b, a in zip(said, blank, again))
    assert repairs.repair(turns.limit(0)).count() == 0


def test_a_long_conversation_is_read_from_its_end():
    signature = "ua" * 20_000 + "u"
    found = repairs.Automaton().repair(signature)
    assert found.cost == 2 and found.audit in ("K" * 40_000 + "D", "D" + "R" * 40_000)
