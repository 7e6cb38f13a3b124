"""Repairs of conversations against a search that orders all edits by cost."""

import heapq
import random

from tidyrent.llm import conversation_repair as repair


def plain_search(turns):
    """Cost and edits of the first repair by cost, then alphabet."""
    heap, seen = [(0, "", 0, repair.START)], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if 2 * i == len(turns) and last in (repair.START, repair.ASSISTANT):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        written = repair.ASSISTANT if last == repair.USER else repair.USER
        heapq.heappush(heap, (cost + 5, edits + "I", i, written))
        if 2 * i < len(turns):
            role, fault = turns[2 * i : 2 * i + 2]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            if fault not in "bd":
                left = cost + (5 if fault == "t" else 0)
                heapq.heappush(heap, (left + 1, edits + "R", i + 1, written))
                if role == "s" and last == repair.START:
                    heapq.heappush(heap, (left, edits + "K", i + 1, repair.SYSTEM))
                if role == repair.NAMES[written][0]:
                    heapq.heappush(heap, (left, edits + "K", i + 1, written))
    raise AssertionError("no repair")


def test_blocks_together_give_the_first_cheapest_edits():
    rng = random.Random(2)
    for _ in range(1500):
        turns = "".join(rng.choice("suauaua?") + rng.choice("......bdt") for _ in range(rng.randrange(1, 14)))
        cuts = sorted({0, len(turns), *(2 * rng.randrange(1, len(turns) // 2 + 1) for _ in range(2))})
        cost, edits = repair.combine([turns[a:b] for a, b in zip(cuts, cuts[1:])])
        assert (cost, "".join(edits)) == plain_search(turns)


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns, damaged for the test.
    said = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "assistant", "And then"), (2, None, None, None), (2, 3, "user", " \t"), (3, 1, "assistant", "Yes."),
        (None, 1, "user", "Who?"), (None, 2, "user", "Me!"),
    ] + [(4, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(150)]
    turns = spark.createDataFrame([(*row, "x") for row in said], "conv_id long, turn long, role string, text string, place string")
    report, repaired = repair.repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (2, 0, 1, 1, 2, 4, "KKKDD"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"), 4: (0, 0, 0, 0, 0, 0, "K" * 150)}
    lines = {}
    for r in sorted(repaired.filter("conv_id is null or conv_id < 4").collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be brief.", "user:Hello?", "assistant:Hello."], None: ["user:Who?", "assistant:Me!"]}
    assert repaired.filter("conv_id = 4").count() == 150


def test_no_conversations(spark):
    report, repaired = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.isEmpty() and repaired.isEmpty()
