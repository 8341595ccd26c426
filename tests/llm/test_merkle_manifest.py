"""The Merkle manifest against a tree built and folded in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle_manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, root string, tree int, place int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes: list[str]) -> list[list[str]]:
    tree = [nodes]
    while len(tree[-1]) > 1:
        tree.append([digest("".join(tree[-1][i : i + 2])) for i in range(0, len(tree[-1]), 2)])
    return tree


def fold(tree: list[list[str]], node: int, value: str) -> tuple[str, str]:
    """The siblings beside the way up from a node, and the top that ``value`` gives in its place."""
    siblings = ""
    for level in tree[:-1]:
        run = level[node // 2 * 2 :][:2]
        siblings += "".join(run[: node % 2] + run[node % 2 + 1 :])
        run[node % 2] = value
        value, node = digest("".join(run)), node // 2
    return siblings, value


def expected(rows: list[tuple]) -> list[tuple]:
    languages = {}
    for r in rows:
        languages.setdefault(r[2], []).append(r)
    names = sorted(languages, key=lambda name: (name is not None, (name or "").encode()))
    for members in languages.values():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {name: levels([leaf(r) for r in languages[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    want = []
    for number, name in enumerate(names):
        for place, r in enumerate(languages[name]):
            changed = r if r[0] is None or r[0] % 7 else (*r[:3], r[3] + 1, r[4])
            inner, subroot = fold(trees[name], place, leaf(changed))
            outer, root = fold(top, number, subroot)
            true_root = top[-1][0]
            want.append((r[0], leaf(r), trees[name][-1][0], true_root, digest(inner + outer), root, root == true_root))
    return want


def by_text(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("depth", [1, 2, 10])
def test_manifest_matches_plain_trees(spark, depth):
    langs = ["en"] * 9 + ["de", "fr", None, ""]
    rows = [(i * 3, "s", langs[i % len(langs)], i, f"text {i} é", "x", 1, 2) for i in range(41)]
    rows += [(None, None, "en", None, None, None, None, None), (3, "s", "en", 7, "", "x", 1, 2), (3, "s", "en", 7, "", "x", 1, 2)]
    docs = spark.createDataFrame(rows, FIELDS)
    received = merkle_manifest.leaf_digest(n_chars=F.col("n_chars") + F.when(F.col("doc_id") % 7 == 0, 1).otherwise(0))
    assert by_text(merkle_manifest.prove_rows(docs, received, depth).collect()) == by_text(expected(rows))


def test_one_row_none_and_unchanged_rows(spark):
    one = [(5, "s", "en", 3, "abc", "x", 1, 2)]
    (row,) = merkle_manifest.prove_rows(spark.createDataFrame(one, FIELDS)).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf(one[0])
    assert row["proof_sha256"] == digest("") and row["verified"]
    assert merkle_manifest.prove_rows(spark.createDataFrame([], FIELDS)).count() == 0


def test_folding_takes_up_the_state_before_the_child():
    nodes = [digest(str(i)) for i in range(11)]
    tree = merkle_manifest.MidstateTree(nodes, 4)
    assert tree.top == levels(nodes)[-1][0]
    for node in range(11):
        assert merkle_manifest.fold(nodes[node], tree.way_up(node)) == tree.top
        assert merkle_manifest.fold("other", tree.way_up(node)) == fold(levels(nodes), node, "other")[1]
