"""The cheapest repair of made-up conversations, against a search through every edit."""

import hashlib
import random
import re
from itertools import product

from pipecheck.llm.turn_repair import repair_turns

TEXTS = ["Yes.", "no end", "", " \t", "Why? ", "ok!"]  # made up for the tests


def brute_force(turns):
    """Try every edit of every turn, with up to two turns inserted at each place."""
    seen, faults = set(), []
    for role, text in turns:
        ended = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not ended else "duplicate" if (role, text) in seen else "truncated" if ended[-1] not in ".!?" else "")
        seen.add((role, text))
    places = [[*product("ua", repeat=n)] for n in range(3)]
    places = [p for some in places for p in some]
    best = None
    for inserted in product(places, repeat=len(turns) + 1):
        for edits in product(["K", "Ru", "Ra", "D"], repeat=len(turns)):
            if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
                continue
            cost, audit, out = 0, "", []
            for i in range(len(turns) + 1):
                for role in inserted[i]:
                    cost, audit = cost + 3, audit + "I"
                    out.append(({"u": "user", "a": "assistant"}[role], ""))
                if i < len(turns):
                    role, text = turns[i]
                    audit += edits[i][0]
                    if edits[i] == "D":
                        cost += 4
                        continue
                    cost += 3 * (faults[i] == "truncated") + 3 * (edits[i] != "K")
                    out.append(({"K": role, "Ru": "user", "Ra": "assistant"}[edits[i]], text))
            if re.fullmatch("(s?(ua)+)?", "".join((r or " ")[0] for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return best, [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(5)
    made = {i: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(TEXTS)) for _ in range(1 + i % 2)] for i in range(40)}
    made |= {100 + i: [(rng.choice(["user", "assistant", "system"]), rng.choice(TEXTS)) for _ in range(3)] for i in range(4)}
    rows = [(i, turn, role, text, "x") for i, turns in made.items() for turn, (role, text) in enumerate(turns)]
    found = repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")).collect()
    assert len(found) == len(made)
    for r in found:
        (cost, audit, digest), faults = brute_force(made[r.conv_id])
        assert (r.cost, r.audit, r.repaired_sha256, [r.blank, r.duplicate, r.truncated]) == (cost, audit, digest, faults), made[r.conv_id]


def test_long_conversation_is_repaired_in_stretches(spark):
    # 5,000 turns in stretches of 128: repaired as if it were read in one piece.
    rng = random.Random(6)
    turns = [(i, rng.choice(["user", "assistant"]), f"{i}{rng.choice(['.', ''])}") for i in range(5000)]
    rows = [(i // 5000 * 7, t, r, x) for i, (t, r, x) in enumerate(turns)]
    found = repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)).first()
    from pipecheck.llm.turn_repair import AT_END, Costs, START
    costs, codes = Costs(), [(r[0], 0 if x[-1] == "." else 3) for _, r, x in turns]
    edits, state = costs.walk(codes, AT_END, START)
    after = AT_END
    for code in reversed(codes):
        after = costs.before(code, after)
    assert found.cost == after[START]
    assert found.audit == "".join(e for e, _, _ in edits) + {0: "", 3: "", 2: "I"}[state]


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 5, "assistant", "Yes."), (None, 1, "user", "Hi.")]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in repair_turns(spark.createDataFrame(rows, schema), spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")).collect()}
    assert (found[1].gaps, found[1].blank, found[1].illegal, found[1].audit) == (1, 1, 1, "DKK")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert found[None].audit == "KI" and found[None].cost == 3
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_turns(spark.createDataFrame([], schema)).count() == 0
