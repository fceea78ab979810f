"""The prefix trie against one built in memory, also when many small blocks and tasks share its branches."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from strikemart.llm import prefix_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple(turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = len(node[-1][1].encode()) * (len(members[node]) - 1) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
    return {
        (
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node],
            sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def made_up(chance: random.Random, count: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations invented for the test: a third are equal, many share beginnings, one is long."""
    found = {}
    for conv_id in chance.sample(range(10 * count), count):
        turns = [("user", "hé"), ("assistant", "ho")] if chance.random() < 0.3 else []
        found[conv_id] = turns + [] if chance.random() < 0.4 else turns + [(chance.choice(["user", ""]), chance.choice("aé")) for _ in range(chance.randrange(6))]
    found[10 * count] = [("user", "hé")] + [("user", "x")] * 300
    return found


def table(spark, conversations):
    rows = [(c, i, role or None, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "conv_id long, turn int, role string, text string, depth string")


@pytest.mark.parametrize("turns_at_once, fan_in", [(300_000, 1024), (40, 3), (1, 2)])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, turns_at_once, fan_in):
    monkeypatch.setattr(prefix_trie, "FAN_IN", fan_in)
    monkeypatch.setattr(prefix_trie, "TURNS_AT_ONCE", turns_at_once)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 2 if fan_in < 9 else 50_000)
    conversations = {c: turns for c, turns in made_up(random.Random(fan_in), 150).items() if turns}
    found = [tuple(row) for row in prefix_trie.nodes(prefix_trie.turn_lists(table(spark, conversations))).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    lists = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<digest string, bytes long>>")
    assert {tuple(row) for row in prefix_trie.nodes(lists).collect()} == expected({4: [], 2: []})
    assert prefix_trie.nodes(lists.where("false")).count() == 0


def test_order_of_turns(spark):
    rows = [(1, None, "user", None), (1, 5, None, "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 1, "user", "c")]
    lists = prefix_trie.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [[turn.bytes for turn in row.turns] for row in lists] == [[0, 1, 1, 1]]
    assert lists[0].turns[1] == lists[0].turns[2] != lists[0].turns[3]


def test_slots_are_dense_and_tell_keys_apart():
    keys = np.random.default_rng(2).integers(0, 40, (5000, 2))
    found, size = prefix_trie.slots(keys)
    assert sorted(set(found.tolist())) == list(range(size))
    assert len({(slot, *key) for slot, key in zip(found.tolist(), keys.tolist())}) == size == len(np.unique(keys, axis=0))
