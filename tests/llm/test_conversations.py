"""Repairs of conversations against a search over all edits."""

import random
import re
from functools import lru_cache
from hashlib import sha256

from tidyload.llm.conversations import repair_report
from tidyload.llm.role_grammar import DELETE, cheapest_edits, grammar

SPACE = " \t\n\v\f\r"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def searched(turns):
    """Cheapest edits of (initial, fault) turns by trying all, as (cost, audit)."""
    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            options += [(c + 3, "I" + a) for r in "ua" if (last, r) in FOLLOWS for c, a in best(i, r, inserted + 1)]
        if i < len(turns):
            initial, fault = turns[i]
            options += [(c + 4, "D" + a) for c, a in best(i + 1, last, 0)]
            for r in "sua" if fault not in ("blank", "duplicate") else "":
                if (last, r) in FOLLOWS and (r == initial or r != "s"):
                    price = (0 if r == initial else 3) + 3 * (fault == "truncated")
                    options += [(c + price, ("K" if r == initial else "R") + a) for c, a in best(i + 1, r, 0)]
        return (min(options),) if options else ()
    return best(0, "", 0)[0]


def test_edits_against_search():
    rng = random.Random(2)
    codes = {(r, f): i + 4 * bool(f) for f in (None, "truncated") for i, r in enumerate("suao")} | {("o", "blank"): DELETE}
    cases = [[rng.choice(list(codes)) for _ in range(rng.randrange(12))] for _ in range(2000)] + [[("u", None)] * 60, []]
    found = cheapest_edits([bytes(codes[t] for t in c) for c in cases])
    assert found == [searched(tuple(c)) for c in cases]


def test_grammar_gives_back_the_sequences():
    rng = random.Random(4)
    sequences = [bytes(rng.choice((1, 1, 2, 8)) for _ in range(rng.randrange(200))) for _ in range(200)] + [b"", bytes([1] * 1001)]
    rules, written = grammar(sequences)

    def whole(symbol):
        return [symbol] if symbol < 9 else whole(rules[symbol - 9][0]) + whole(rules[symbol - 9][1])
    assert [bytes(x for s in w for x in whole(s)) for w in written] == sequences
    assert len(rules) + sum(map(len, written)) < sum(map(len, sequences)) / 3


def expected(rows):
    """The report of one conversation, worked out row by row."""
    rows = sorted(((turn, role or " ", " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [r[1][:1] if r[1][:1] in "sua" else "o" for r in rows]
    cost, audit = searched(tuple(zip(initials, faults)))
    out, left, last = [], iter(rows), ""
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            out.append(f"{role}:{text}")
            last = role[0]
    assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in out))
    turns = {r[0] for r in rows} - {None}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, sha256("\n".join(out).encode()).hexdigest())


def test_report(spark):
    """Made-up conversations of few texts, so that rows repeat, with nulls, gaps and odd roles."""
    rng = random.Random(6)
    rows = []
    for conv in [*range(300), None]:
        for turn in range(rng.randrange(1, 9)):
            for _ in range(rng.choice((0, 1, 1, 1, 1, 2))):
                rows.append((conv, rng.choice((turn, turn, turn, None, turn + 3)), rng.choice(("user", "assistant", "system", "tool", None)),
                             rng.choice(("Yes.", "No!  ", "And then", "", " \t\n", None, f"Text {turn}?\n", f"{turn}"))))
    rows += [(1000, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns.repartition(6).withColumn("nth", turns["turn"])).collect()}
    long = found.pop(1000)
    assert long[:7] == (0, 0, 0, 0, 0, 6, "I" + "K" * 20_000 + "I")
    assert found == {conv: expected([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows} - {1000}}
    assert repair_report(turns.limit(0)).count() == 0
