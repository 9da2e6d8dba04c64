"""Conversation repair against a plain search over all edits."""

import hashlib
import random

from shelfmark.llm import turn_repair

ROWS = "conv_id long, turn long, role string, text string, audit string"


def cheapest_by_search(pattern):
    """(cost, letters) by walking the grammar turn by turn and keeping the best way into each state."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(4):
            for last, (cost, letters) in list(best.items()):
                for role in after[last].replace("s", ""):
                    best[role] = min(best.get(role, (1 << 30, "")), (cost + 2, letters + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for turn in pattern:
        following = {}

        def offer(last, cost, letters):
            following[last] = min(following.get(last, (1 << 30, "")), (cost, letters))

        for last, (cost, letters) in best.items():
            offer(last, cost + 3, letters + "D")
            if turn == "-":
                continue
            for role in after[last]:
                stays = cost + turn.isupper()
                if turn.lower() == role:
                    offer(role, stays, letters + "K")
                if role != "s":
                    offer(role, stays + 2, letters + "R")
        best = with_inserts(following)
    return min(best[last] for last in ("", "a") if last in best)


def test_alignment_equals_a_search_over_all_edits():
    rng = random.Random(3)
    for _ in range(600):
        pattern = "".join(rng.choices("uasxUASX-", [6, 6, 1, 1, 1, 1, 1, 1, 2], k=rng.randrange(0, 14)))
        best = turn_repair.align(pattern, turn_repair.START)
        assert min(best[last] for last in ("", "a") if last in best) == cheapest_by_search(pattern), pattern


def test_blocks_give_the_result_of_one_alignment(monkeypatch):
    rng = random.Random(4)
    for block in (1, 3, 8):
        monkeypatch.setattr(turn_repair, "BLOCK", block)
        for _ in range(150):
            letters = rng.choices("uasxUA-", [6, 6, 1, 1, 1, 1, 2], k=rng.randrange(1, 40))
            faults = {"-": "blank", "U": "truncated", "A": "truncated"}
            turns = [(i, letter.lower(), "text", faults.get(letter)) for i, letter in enumerate(letters)]
            edits = list(turn_repair.repair(iter(turns)))
            cost, audit = cheapest_by_search("".join(letters))
            assert "".join(e[1] for e in edits) == audit, letters
            roles = "".join(e[4][0] for e in edits if e[1] != "D")
            assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_conversations_of_every_kind(spark):
    # Made-up turns; "audit" is an extra column whose name clashes with a result column.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "cut"),
        (3, None, "system", "Be kind."), (3, 5, "assistant", "Yes."),
        (4, 1, None, None), (4, 2, "user", ""),
        (None, 1, "user", "Who?"),
    ]
    frame = spark.createDataFrame([(*r, "mine") for r in rows], ROWS)
    got = {r.conv_id: r for r in turn_repair.summarise(turn_repair.repair_conversations(frame)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def values(conv_id):
        r = got[conv_id]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    assert values(1) == (0, 0, 0, 0, 0, 0, "KK") and got[1].repaired_sha256 == sha("user:Hi.\nassistant:Hello.")
    assert values(2) == (2, 0, 1, 1, 1, 4, "KDK") and got[2].repaired_sha256 == sha("user:Hi.\nassistant:cut")
    assert values(3) == (0, 0, 0, 0, 1, 2, "KIK")
    assert got[3].repaired_sha256 == sha("system:Be kind.\nuser:\nassistant:Yes.")
    assert values(4) == (0, 2, 0, 0, 1, 6, "DD") and got[4].repaired_sha256 == sha("")
    assert values(None) == (0, 0, 0, 0, 0, 2, "KI")
    assert turn_repair.summarise(turn_repair.repair_conversations(frame.limit(0))).isEmpty()


def test_a_long_conversation_is_streamed(spark):
    # Made-up conversation of 30,000 turns, every tenth one given to the user.
    rows = spark.range(30_000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0 or id % 10 = 5, 'user', 'assistant') role", "concat('turn ', id, '.') text")
    got = turn_repair.summarise(turn_repair.repair_conversations(rows)).first()
    assert got.cost == 2 * 3000 and got.audit == "KKKKKRKKKK" * 3000
