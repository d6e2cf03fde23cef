"""Packing, the tree of shared beginnings and ranked search, against brute force over small rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskmetrics.llm import lexical_search, packing, prefix_tree, tree_sums
from deskmetrics.llm.word_bpe import WordTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    """Made-up texts of letters, marks and white space in random order, and the empty cases."""
    draw = random.Random(4)
    letters = "aAé1 2'strevml\n\t !. 漢😀İΣ́\x85\xa0ß"
    return [None, "", "  ", "it's we'll 'sabc ''s", "x<|endoftext|>y", "a" * 3000] + ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(800)]


def test_word_tokens_equal_the_library():
    library, texts = Tokenizer.from_file(TOKENIZER), odd_texts()
    ids, first = WordTokenizer(TOKENIZER).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("low,high,n", [(1, 20, 300), (7, 14, 300), (11, 12, 40), (1, 3, 5), (20, 21, 3)])
def test_exchanges_keep_all_pieces_and_never_need_more_bins(low, high, n):
    draw = random.Random(n)
    lengths = [draw.randrange(low, high) for _ in range(n)]
    before = packing.best_fit(lengths, 20)
    after = packing.exchange([list(b) for b in before], 20)
    assert sorted(x for b in after for x in b) == sorted(lengths)
    assert max(map(sum, after)) <= 20 and len(after) <= len(before)


def test_exchange_empties_a_bin():
    assert sorted(map(sum, packing.exchange([[6, 2], [5, 3], [4]], 10))) == [10, 10]


def test_documents_are_packed_without_gaps(spark):
    texts = odd_texts()[:300] + [None, "word " * 500]
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = packing.token_pieces(docs, TOKENIZER, capacity=64)
    packed = packing.pack(pieces, capacity=64, group_pieces=100).toPandas()
    assert len(packed) == pieces.count()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]] and rows["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.05 * packed["length"].sum() / 64 + 1
    library = Tokenizer.from_file(TOKENIZER)
    expected = Counter(tuple(library.encode(t or "", add_special_tokens=False).ids + [0]) for t in texts[-2:])
    last = packed[packed["doc_id"] == len(texts) // 2 - 1].sort_values("start", kind="stable")
    assert sum(last["length"]) == sum(len(ids) * n for ids, n in expected.items())
    whole = packing.sequences(spark.createDataFrame(packed)).toPandas()
    assert (whole["token_ids"].map(len) == 4 * whole["length"]).all()
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random", "forest"])
def test_subtree_sums(spark, shape):
    draw = random.Random(9)
    parent = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: draw.randrange(i), "forest": lambda i: i - 2 if i > 1 else None}[shape]
    parents = [None] + [parent(i) for i in range(1, 60)]
    depth = []
    for p in parents:
        depth.append(0 if p is None else depth[p] + 1)
    values = [draw.randrange(10) for _ in parents]
    expected = list(values)
    for i in range(59, 0, -1):
        if parents[i] is not None:
            expected[parents[i]] += expected[i]
    nodes = spark.createDataFrame(list(zip(range(60), parents, depth, values, strict=True)), "id long, parent long, depth long, v long")
    assert {r["id"]: r["v"] for r in tree_sums.subtree_sums(nodes, ["v"]).collect()} == dict(enumerate(expected))


def test_tree_of_beginnings_equals_brute_force(spark):
    # The dialogues are made up for this test; some turns lack a number, role or text, and some are repeated.
    draw = random.Random(5)
    rows = [(c, draw.choice([None, 0, 1, 2, 3]), draw.choice(["al", "bo", None]), draw.choice(["Hi", "Good day", "", None])) for c in range(40) for _ in range(draw.randrange(1, 5))]
    rows += [(100, i, "al", "One word more") for i in range(20)] + [(None, 1, "al", "Lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit(3))
    ids = spark.createDataFrame([(3,), (200,), (None,)], "conv_id long")
    talks = defaultdict(list, {200: []})
    for c, t, role, text in rows:
        if c is not None:
            talks[c].append((-1 if t is None else t, role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(said)] for c, said in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums, expected = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [sums[x] for x in children[node]]
        words = len(re.findall(prefix_tree.WORD, node[-1][1])) if node else 0
        sums[node] = sum(x[0] for x in below) or 1, sum(x[1] for x in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        expected.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *sums[node], sha256(ends.encode()).hexdigest()))
    found = prefix_tree.described_tree(turns, ids).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert prefix_tree.described_tree(turns.limit(0)).count() == 0


@pytest.mark.parametrize("pack_terms", [5, 32_768])
def test_search_equals_scoring_every_document(spark, pack_terms, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 30)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(draw.choice(words[: draw.randrange(1, 41)]) for _ in range(n))
    rows = [(i, text(draw.randrange(0, 60))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "W1, w2! É"), (5, rows[5][1]), (203, "w3 " * 5000)]
    items = [(1, text(8)), (2, "nothing here"), (3, None), (4, "É w1"), (5, " ".join(words)), (6, "w7"), (6, "w8 w7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    found = lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), pack_terms=pack_terms)
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t in rows if terms(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    having = Counter(w for _, c in counts for w in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i].update(terms(t))
    expected = []
    for i, own in wanted.items():
        weight = {w: floor(1000 * log((2 * n + 2) / (2 * having[w] + 1))) for w in own}
        scores = [(-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * c.total() * n // total))) for w in own), d) for d, c in counts]
        expected += [(i, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:10]) if s < 0]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert lexical_search.best_documents(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)).count() == 0
    assert lexical_search.best_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_masks_of_many_terms():
    block = lexical_search.Block(np.arange(3), np.full(3, 100), np.array([0, 1, 2, 2]), np.array([0, 70, 0, 70]), np.ones(4, np.int64), 71)
    present, docs, first = block.masks(np.arange(71))
    assert present.sum(axis=1).tolist() == [1, 1, 2] and sorted(docs.tolist()) == [0, 1, 2] and first.tolist() == [0, 1, 2, 3]


def test_very_deep_trees(spark):
    n = 2_000
    nodes = spark.range(n).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"), F.col("id").alias("depth"), F.lit(1).cast("long").alias("v"))
    assert tree_sums.subtree_sums(nodes, ["v"]).where(F.col("v") != n - F.col("id")).count() == 0
