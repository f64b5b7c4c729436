"""Benchmark leaks: exact and edited copies are found, other text is not."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from headway.llm import leaks
from headway.llm.leaks import drop_leaks, find_leaks


def test_copies_edits_and_clean_text(spark, documents, prose, odd_texts):
    items = [(i, prose(900 + i, 25)) for i in range(6)] + [(6, None), (7, "too short"), (8, prose(900, 25))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[2][1].split()
    changed = " ".join(w for i, w in enumerate(words) if i != 9) + " "
    changed = changed.replace(words[4], "other").replace(words[17], "other more")
    rows = [(i, f"{prose(i, 300)} {items[i][1].upper()} {prose(50 + i, 40)}") for i in range(2)]
    rows += [(2, f"{prose(2, 5000)}\n{changed}"), (3, " ".join(words[:8])), (4, prose(4, 400)), (5, f"{items[3][1]} {items[4][1]}")]
    # One item leaked into most documents: its seeds are not rare, yet all are found.
    rows += [(100 + i, f"{prose(500 + i, 20)} {items[5][1]}") for i in range(60)]
    rows += [(1000 + i, t) for i, t in enumerate(odd_texts)]
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(documents(rows), benchmark).collect()}
    assert set(found) == {(0, 0), (0, 8), (1, 1), (2, 2), (5, 3), (5, 4)} | {(100 + i, 5) for i in range(60)}
    assert found[0, 0] == 1 and 0.6 < found[2, 2] < 0.95
    left = drop_leaks(documents(rows), benchmark)
    assert {r.doc_id for r in left.collect()} == {3, 4} | {1000 + i for i in range(12)}
    assert left.columns == documents([]).columns


def test_empty_tables(spark, documents, prose):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents([(1, prose(1))]), none).collect() == []
    assert find_leaks(documents([]), spark.createDataFrame([(1, prose(1))], "item_id long, text string")).collect() == []


def test_edited_item_in_many_documents(spark, documents, prose):
    """Neither how often an edited copy occurs nor how often a part of the item does hides a pair."""
    edited, half = prose(900, 40), prose(901, 40)
    changed = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(edited.split()))
    widely = " ".join(half.split()[:20])
    rows = [(i, f"{prose(i, 30)} {changed} {prose(100 + i, 30)}") for i in range(60)]
    rows += [(100 + i, f"{prose(200 + i, 30)} {widely} {prose(300 + i, 30)}") for i in range(60)]
    benchmark = spark.createDataFrame([(0, edited), (1, half)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.similarity, r.last_word) for r in find_leaks(documents(rows), benchmark).collect()}
    assert set(found) == {(i, 0) for i in range(60)} | {(100 + i, 1) for i in range(60)}
    # 32 words stay, 7 replaced ones lie between them.
    assert {found[i, 0] for i in range(60)} == {((32 - 7 / 2) / 40, 68)}


def test_equals_an_alignment_of_all_pairs():
    """Items with every third word replaced, dropped or doubled are found, as far as their score reaches the limit."""
    chance = random.Random(6)
    vocabulary = ["".join(chance.choice("abcdefgh") for _ in range(4)) for _ in range(60)]
    items = [[chance.choice(vocabulary) for _ in range(chance.randint(1, 24))] for _ in range(40)]
    common = items[0][:3]
    items += [common + [chance.choice(vocabulary) for _ in range(9)] for _ in range(20)]

    def edited(item: list[str], step: int, kind: str) -> list[str]:
        change = {"replace": lambda w: ["new"], "drop": lambda w: [], "add": lambda w: [w, "new"], "keep": lambda w: [w]}[kind]
        return [new for i, word in enumerate(item) for new in (change(word) if i % step == step - 1 else [word])]

    texts = [edited(item, step, kind) for item in items for step in (1, 2, 3, 5) for kind in ("replace", "drop", "add", "keep")]
    texts = [[chance.choice(vocabulary) for _ in range(5)] + text + common for text in texts]
    table = pa.table({"id": list(range(len(items))), "text": [" ".join(item) for item in items]})
    for least in (0.5, 0.7):
        index = leaks._items(table, least)
        found = leaks.words(leaks.flat(pa.array([" ".join(text) for text in texts])))
        got = {(doc, item): score for doc, item, score, _ in leaks.text_leaks(found, index, leaks._coarse(index.seeds), least)}
        want = {}
        for doc in range(len(texts)):
            for item in range(len(items)):
                if len(items[item]) >= leaks.SHORTEST:
                    score, _ = leaks.aligned(index.words[index.first[item] : index.last[item]], found.hashes[found.first[doc] : found.last[doc]])
                    if score >= least:
                        want[doc, item] = score
        assert got == want and len(want) > 300


def test_a_phrase_common_to_many_items_is_hardly_looked_up():
    """Seeds of a phrase that 2,000 made-up items share are left out; each item keeps rarer ones."""
    texts = [f"which of the following is true {' '.join(f'w{i}x{j}' for j in range(14))}" for i in range(2000)]
    index = leaks._items(pa.table({"id": list(range(2000)), "text": texts}), 0.5)
    _, shared = np.unique(index.seeds, return_counts=True)
    assert shared.max() == 1 and len(np.unique(index.item)) == 2000
