"""The conversation trie against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from tabletalk.llm import conversation_trie
from tabletalk.llm.queries import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv_id, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        ends = sorted(c for c in ids if len(convs[c]) == len(prefix))
        out.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                 sum(len(p) == len(prefix) + 1 for p in below), len(childless),
                 sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def ordered(rows):
    convs = {}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(conv_id, []).append((role or "", text or ""))
    return convs


def made_up_turns(seed: int) -> list[tuple]:
    """Invented chats from a small stock of lines, so that many openings are shared."""
    pick = random.Random(seed)
    lines = [None, "", "yes", "tell me more", "deal the cards", " roll  two dice "]
    rows = []
    for conv_id in range(90):
        if conv_id % 20 or conv_id == 40:
            rows += [(conv_id, t, pick.choice(["user", "user", None]), pick.choice(lines)) for t in range(pick.choice([1, 2, 5]))]
    return rows + [(7, None, "system", "play fair")] + [(88, t, "user", "again") for t in range(1, 60)]


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", shard)
    rows = made_up_turns(1)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = conversation_trie.trie(spark, conversation_trie.conversations(turns))
    assert {tuple(r) for r in found.collect()} == brute_force(ordered(rows))
    assert found.count() == len(brute_force(ordered(rows)))


def test_families_share_an_opening(spark, scratch):
    import zlib

    rows = made_up_turns(2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/conversations.parquet")
    own = ordered(rows)
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    found = conversation_prefixes(spark, scratch)
    assert {tuple(r) for r in found.collect()} == brute_force(rebuilt)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.trie(spark, conversation_trie.conversations(turns)).count() == 0
