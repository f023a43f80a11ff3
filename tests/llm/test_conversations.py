"""The conversation repair against an exhaustive version; all turns here are made up for the tests."""

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from possum.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, _rank string"


def plain_edits(initials, faults):
    """Price and letters of the cheapest edits, by trying all."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserted):
        ways = [(0, "")] if i == len(initials) and last in ("", "a") else []
        if i < len(initials):
            cost, edits = rest(i + 1, last, 0)
            ways.append((cost + 3, "D" + edits))
            if faults[i] in ".t":
                cut = faults[i] == "t"
                if initials[i] == follows[last] or (initials[i] == "s" and last == ""):
                    cost, edits = rest(i + 1, initials[i], 0)
                    ways.append((cost + cut, "K" + edits))
                cost, edits = rest(i + 1, follows[last], 0)
                ways.append((cost + 2 + cut, "R" + edits))
        if inserted < 3:
            cost, edits = rest(i, follows[last], inserted + 1)
            ways.append((cost + 2, "I" + edits))
        return min(ways, default=(10 ** 9, ""))

    return rest(0, "", 0)


def plain_repair(turns):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of one conversation."""
    def key(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)

    turns = sorted((t[1:4] for t in turns), key=key)
    seen, faults = set(), ""
    for _, role, text in turns:
        ink = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults += "b" if not ink else "d" if (role, text) in seen else "." if ink[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[0] if r and r[0] in "sua" else "x" for _, r, _ in turns)
    cost, audit = plain_edits(initials, faults)
    lines, last, row = [], "", 0
    for edit in audit:
        role, text = (turns[row][1:] if edit != "I" else (None, ""))
        row += edit != "I"
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        lines.append(f"{role}:{text}")
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    rnd = random.Random(8)
    texts = ["Hello there.", "Why?", "No end", "Yes!", " \n", "", None, "Été. ", "Hello there.\t"]
    rows = [(c, rnd.choice([None, *range(7)]), rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             rnd.choice(texts)) for c in range(150) for _ in range(rnd.randint(1, 9))]
    rows += [(900, t, "user" if t % 2 else "assistant", f"Turn {t % 4000}{rnd.choice('.?x')}") for t in range(9000)]
    rows += [(901, 1, "user", "long " * 100_000), (None, 1, "assistant", "Who?"), (None, 2, "user", "Me.")]
    return [(*r, "clash", "clash") for r in rows]


def test_search_finds_the_first_of_the_cheapest_repairs():
    rnd = random.Random(2)
    for _ in range(1500):
        size = rnd.choice([0, 1, 2, 5, 9, 31, 32, 33, 70])
        initials, faults = ("".join(rnd.choice(a) for _ in range(size)) for a in ("suaxuaua", "....btd"))
        assert conversations.cheapest_edits(initials, faults) == plain_edits(initials, faults)


def test_repairs_match_an_exhaustive_version(spark, turns):
    rows = conversations.marked(spark.createDataFrame(turns, SCHEMA).repartition(4))
    audits = conversations.audited(rows)
    digests = {r[0]: r[1] for r in conversations.digests(conversations.repaired(rows, audits)).collect()}
    got = {r["conv_id"]: r for r in audits.collect()}
    assert set(got) == {t[0] for t in turns}
    for conv, r in got.items():
        own = [t for t in turns if t[0] == conv]
        found = (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"],
                 digests.get(conv, sha256(b"").hexdigest()))
        if len(own) < 100:
            assert found == plain_repair(own)
        else:
            assert len(r["audit"].replace("I", "")) == len(own) and conv in digests


def test_no_conversations(spark):
    rows = conversations.marked(spark.createDataFrame([], SCHEMA))
    audits = conversations.audited(rows)
    assert audits.count() == conversations.digests(conversations.repaired(rows, audits)).count() == 0
