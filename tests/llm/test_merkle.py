"""Dataset proofs against trees built one row at a time."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linkrank.llm import merkle


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of hashes and, for each, the hashes beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            beside[i] += nodes[first:place] + nodes[place + 1 : first + 8]
            at[i] = place // 8
        nodes = [hashed(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def expected(rows: list[tuple]) -> dict:
    """``leaf, subroot, root, proof`` by id for rows of ``id, group, text``."""
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r[0]: hashed(*map(text, r)) for r in rows}
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(r[0] for r in rows if r[1] == g) for g in groups}
    trees = {g: tree([leaves[i] for i in members[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    return {
        i: (leaves[i], trees[g][0], root, hashed(*trees[g][1][n], *above[k]))
        for k, g in enumerate(groups)
        for n, i in enumerate(members[g])
    }


@pytest.mark.parametrize("sizes", [[1], [8], [1, 1], [9, 1, 0, 64], [700, 65, 3] + [2] * 8])
def test_proofs_equal_a_tree_built_row_by_row(spark, sizes):
    names = [None, "", "é", *"abcdefghijk"]
    rows = [(n * 10_000 + i, names[n], [None, "", "Some text", "ß long " * 300][i % 4]) for n, size in enumerate(sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "order long, item string, hash string").repartition(5)
    leaf = merkle.leaf_hash(*[F.col(c) for c in docs.columns])
    changed = merkle.leaf_hash(F.col("order"), F.col("item"), F.concat("hash", F.lit(".")))
    found = merkle.proofs(docs, leaf, F.col("item"), F.col("order"), id=F.col("order"), other=changed)
    proof = F.sha2(merkle.proof_text(F.col("steps")), 256)
    found = found.select("id", "leaf", "subroot", "root", proof, merkle.folded(F.col("leaf"), F.col("steps")) == F.col("root"), merkle.folded(F.col("other"), F.col("steps")) == F.col("root")).collect()
    assert {r[0]: tuple(r)[1:5] for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r[5] for r in found)
    texts = {r[0]: r[2] for r in rows}
    assert all(r[6] == (texts[r[0]] is None) for r in found)  # a null text has nothing to change


def test_repeated_rows_and_null_ids_all_get_proofs(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None), (2, "a")], "id long, text string")
    leaf = merkle.leaf_hash(F.col("id"), F.col("text"))
    found = merkle.proofs(docs, leaf, F.lit("all"), F.col("id"), id=F.col("id")).withColumn("ok", merkle.folded(F.col("leaf"), F.col("steps")) == F.col("root"))
    assert found.count() == 5 and found.where("ok").count() == 5


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "id long")
    assert merkle.proofs(docs, merkle.leaf_hash(F.col("id")), F.lit("all"), F.col("id"), id=F.col("id")).count() == 0
