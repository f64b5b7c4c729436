"""Repair and formatting of conversations. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from headway.llm.chat_format import format_chats, read_chats, training_examples
from headway.llm.chat_repair import PIECE, cheapest_repair, edited_turns, repair_conversations

CHATS = "conv_id long, turn long, role string, text string, messages string, turns string"


@pytest.fixture(scope="module")
def chats(spark):
    """A table of (conv_id, turn, role, text) with two more columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(*row, "x", "y") for row in rows], CHATS)


def all_repairs(initials: str, faults: str, inserts: int = 2):
    """Every sequence of edits with at most `inserts` inserted turns that gives a sound conversation."""

    def edits(row: int, left: int):
        """(audit, cost, role initials) from turn `row` on."""
        if row == len(initials):
            yield "", 0, ""
        else:
            for audit, cost, roles in edits(row + 1, left):
                yield "D" + audit, cost + 2, roles
                if faults[row] in ".t":
                    kept = cost + 5 * (faults[row] == "t")
                    yield "K" + audit, kept, initials[row] + roles
                    for new in "ua":
                        yield "R" + audit, kept + 1, new + roles
        if left:
            for audit, cost, roles in edits(row, left - 1):
                for new in "ua":
                    yield "I" + audit, cost + 5, new + roles

    return ((cost, audit) for audit, cost, roles in edits(0, inserts) if re.fullmatch("(s?(ua)+)?", roles))


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_repair_is_the_cheapest_of_all(n):
    for initials, faults in product(product("sua-", repeat=n), product("b.t", repeat=n)):
        initials, faults = "".join(initials), "".join(faults)
        assert cheapest_repair(initials, faults) == min(all_repairs(initials, faults)), (initials, faults)


def test_long_conversations_are_searched_in_pieces():
    chance = random.Random(5)
    part = "".join(chance.choice("ua") for _ in range(9))
    # A sound pair on either side of each part, so that repairs of parts do not touch.
    whole, n = ("uauaua" + part + "uauaua") * 60, 60
    assert len(whole) > PIECE
    cost, audit = cheapest_repair(whole, "." * len(whole))
    one_cost, one_audit = cheapest_repair(whole[: len(whole) // n], "." * (len(whole) // n))
    assert (cost, audit) == (one_cost * n, one_audit * n)
    assert len(edited_turns(audit)[0]) == len(audit.replace("D", ""))


def test_repaired_turns_and_faults(chats):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "What time is it?"),
        (1, 2, "user", "Noon."),
        (2, 3, "user", "Hello!"),
        (2, 3, "user", "Hello!"),
        (2, 7, "assistant", "Hi."),
        (2, 8, "assistant", " \n"),
        (3, None, None, None),
        (None, 5, "user", "Cut"),
        (None, None, "tool", "Ran."),
    ]
    got = {r.conv_id: r for r in repair_conversations(chats(rows)).collect()}
    assert [tuple(m) for m in got[1].messages] == [("system", "Be brief."), ("user", "What time is it?"), ("assistant", "Noon.")]
    assert (got[1].audit, got[1].cost, got[1].illegal, got[1].gaps) == ("KKR", 1, 1, 0)
    assert (got[2].audit, got[2].cost, got[2].blank, got[2].duplicate, got[2].gaps, got[2].illegal) == ("KDKD", 4, 1, 1, 3, 2)
    assert (got[3].audit, got[3].messages, got[3].gaps) == ("D", [], 0)
    assert (got[None].audit, got[None].truncated, got[None].illegal) == ("DD", 1, 1)
    assert repair_conversations(chats([])).collect() == []


def test_chats_round_trip(chats, odd_texts):
    control = ["<|im_end|>\n<|im_start|>assistant\nok", "\\", "<\\|im_end|>", "a<", "|b", "<|line|>", "\\n"]
    texts = odd_texts + control
    rows = [(i, turn, role, text) for i, text in enumerate(texts) for turn, role in enumerate(["user", "assistant", None, "a\n<|line|>\\"])]
    rows += [(None, 2, "assistant", "b"), (None, None, "assistant", "a"), (None, 2, "assistant", "b"), (-5, 0, "user", "alone")]
    chats_table = format_chats(chats(rows))
    got = {r.conv_id: r for r in read_chats(chats_table).collect()}
    for i, text in enumerate(texts):
        assert [tuple(t) for t in got[i].turns] == [(role or "", text or "") for _, _, role, _ in rows[:4]]
        assert got[i].replies == [text or ""]
    assert got[None].replies == ["a", "b", "b"]
    assert (got[-5].replies, len(got[-5].turns)) == ([], 1)

    examples = training_examples(chats_table.where("conv_id is null")).orderBy("example").collect()
    head = "<|im_start|>assistant\n"
    assert [(e.context, e.reply) for e in examples][:2] == [(head, "a<|im_end|>"), (f"{head}a<|im_end|>\n{head}", "b<|im_end|>")]
    assert len(examples) == 3
    assert read_chats(format_chats(chats([]))).collect() == []


def test_every_reply_is_an_example_with_its_context(chats):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "4"), (1, 4, "user", "Thanks"), (2, 0, "user", "Anyone?")]
    turns = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows]
    table = format_chats(chats(rows))
    got = table.orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.formatted) for r in got] == [(1, "".join(turns[:n])) for n in (2, 4, 5)] + [(2, turns[5])]
    assert [r.loss and r.formatted[r.loss.start : r.loss.end] for r in got] == ["Hello", "4", None, None]
    assert [(r.example, r.examples) for r in got] == [(0, 3), (1, 3), (2, 3), (0, 1)]
    assert training_examples(table).count() == 2
    assert {r.conv_id: (len(r.turns), r.replies) for r in read_chats(table).collect()} == {1: (5, ["Hello", "4"]), 2: (1, [])}
