"""Vector codes, vector search and the conversation tree against plain loops."""

import hashlib
import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import conversation_trie, queries, vector_codes, vector_search

VECTORS = "vec_id long, embedding array<float>, label int"


def vectors(n, dim=8, seed=3):
    """Invented vectors around a few centres, with repeats and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.4, (5, dim))
    rows = []
    for i in range(n):
        v = (centres[i % 5] + rng.normal(0, 0.05, dim)).astype(np.float32).tolist()
        if i % 11 == 4:
            v = rows[i // 2][1]
        if i % 37 == 5:
            v = None
        elif i % 37 == 6:
            v = [None] + [0.5] * (dim - 1)
        elif i % 37 == 7:
            v = [math.nan] * dim
        elif i % 37 == 8:
            v = [math.inf] + [0.5] * (dim - 1)
        rows.append((i * 3, v, None if i % 13 == 0 else i % 4))
    return rows


def sound(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Full comparison of every part with every entry, in Python integers."""
    rows = sorted(sound(rows))
    points = [[math.floor(1024 * x) for x in v] for _, v, _ in rows]
    w = len(points[0]) // parts
    cut = [[p[i * w : (i + 1) * w] for p in points] for i in range(parts)]
    books = [[list(p) for p in part[:entries]] for part in cut]

    def near(p, book):
        return min((sum((a - b) ** 2 for a, b in zip(p, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(cut, books):
            groups = defaultdict(list)
            for p in part:
                groups[near(p, book)[1]].append(p)
            for i, members in groups.items():
                book[i] = [sum(c) // len(members) for c in zip(*members)]
    final = [[near(p, book) for p in part] for part, book in zip(cut, books)]
    codes = {r[0]: ("".join(f"{f[i][1]:02x}" for f in final), sum(f[i][0] for f in final)) for i, r in enumerate(rows)}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return codes, digest


@pytest.mark.parametrize("entries", [3, 256])
def test_vector_codes_equal_full_comparison(spark, entries):
    rows = vectors(400)
    df = spark.createDataFrame(rows, VECTORS).repartition(5)
    coded, books = vector_codes.compress_vectors(df.withColumn("codes_", F.lit("kept")), "vec_id", "embedding", entries=entries)
    expected, digest = plain_codes(rows, entries=entries)
    got = coded.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected
    assert {r.codes_ for r in got} == {"kept"}
    assert books.sha256() == digest


def test_vector_codes_by_balls_equal_all_distances():
    rng = np.random.default_rng(1)
    for size in (2, 30, 256):
        entries = rng.integers(-40, 40, (size, 3))
        entries[size // 2] = entries[0]
        points = rng.integers(-50, 50, (3000, 3))
        held = rng.integers(0, size, 3000).astype(np.uint8)
        for a, b in zip(vector_codes.nearest(points, entries), vector_codes.nearest(points, entries, held)):
            assert (a == b).all()


def test_group_errors_join_nulls(spark):
    coded = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (None, 8)], "label int, error long")
    got = vector_codes.add_group_error(coded, "label", "label_error").collect()
    assert sorted((r.error, r.label_error) for r in got) == [(5, 11), (6, 11), (7, 15), (8, 15)]


def test_vectors_without_a_usable_row(spark):
    for rows in ([], [(1, None, 1), (2, [], None)]):
        df = spark.createDataFrame(rows, VECTORS)
        coded, books = vector_codes.compress_vectors(df, "vec_id", "embedding")
        assert coded.count() == 0 and coded.columns == ["vec_id", "embedding", "label", "code", "error"]
        assert books.sha256() == hashlib.sha256(b"").hexdigest()
        assert vector_search.search_vectors(df, "vec_id", "embedding", F.lit(True)).count() == 0


@pytest.mark.parametrize("components", [vector_search.SHARD_COMPONENTS, 300])
def test_vector_search_equals_all_products(spark, monkeypatch, components):
    monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", components)
    rows = vectors(700) + [(9000, [1e30] * 8, 0), (9001, [0.1] * 3, 0), (9003, [0.2] * 3, 0)]
    df = spark.createDataFrame(rows, VECTORS).repartition(7)
    got = vector_search.search_vectors(df, "vec_id", "embedding", F.col("vec_id") % 5 == 0, k=6)
    whole = {r[0]: [max(-(1 << 24), min(1 << 24, math.floor(256 * x))) for x in r[1]] for r in sound(rows)}
    expected = set()
    for q, a in whole.items():
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(a) == len(b))
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:6], 1)}
    assert {tuple(r) for r in got.collect()} == expected


def plain_tree(rebuilt):
    """Nodes by walking over every prefix of every conversation."""
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, who in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(who) if len(rebuilt[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add(
            (min(who), len(node), parent, len(who), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return rows


def plain_rebuild(rows):
    own = defaultdict(list)
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[c].append((role or "", text or ""))
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    return out


NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_conversation_tree_equals_plain_walk(spark, tmp_path):
    # Chat turns made up for this test.
    words = ["hi", "ok", "", None, "why?"]
    rng = np.random.default_rng(5)
    rows = []
    for c in range(100, 420):
        if c == 200:
            continue  # a missing base conversation
        for t in range(int(rng.integers(1, 9))):
            turn = None if t == 0 and c % 7 == 0 else t
            rows.append((c, turn, ["user", "assistant", None][t % 2 if c % 9 else 2], words[int(rng.integers(0, 5)) if t > 1 else 0]))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    df.repartition(6).write.parquet(str(tmp_path / "conversations.parquet"))
    got = queries.conversation_prefixes(spark, str(tmp_path))
    assert {tuple(r) for r in got.select(NODE).collect()} == plain_tree(plain_rebuild(rows))


def test_conversation_tree_without_turns(spark, tmp_path):
    empty = spark.createDataFrame([], "conv_id long, depth long, a long, b long, chars long")
    assert conversation_trie.prefix_tree(empty).count() == 0
    turnless = spark.createDataFrame([(7, 0, 0, 0, 0), (12, 0, 0, 0, 0)], empty.schema)
    ends = hashlib.sha256(b"7,12").hexdigest()
    assert [tuple(r) for r in conversation_trie.prefix_tree(turnless).select(NODE).collect()] == [(7, 0, None, 2, 0, 1, 0, ends)]
