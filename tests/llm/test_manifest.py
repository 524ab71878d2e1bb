"""The Merkle manifest against the same trees built by plain recursion, on made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bazaarlens.llm.manifest import fold, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of `nodes`, and the siblings of each on the way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            path += nodes[at ^ 1 : (at ^ 1) + 1]
        places = [at // 2 for at in places]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def manifest(rows: list[tuple]) -> dict[int, tuple[str, str, str, str]]:
    """Leaf, subroot, root and joined siblings of each doc_id."""
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    of = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in languages}
    trees = {lang: tree([leaf(r) for r in found]) for lang, found in of.items()}
    root, above = tree([trees[lang][0] for lang in languages])
    return {
        r[0]: (leaf(r), trees[lang][0], root, "".join(path + outer))
        for lang, outer in zip(languages, above)
        for r, path in zip(of[lang], trees[lang][1])
    }


def documents(size: int) -> list[tuple]:
    languages = [None, "", "en", "en", "en", "én", "z"]
    rows = [(7 * i % 1009 - 40, f"s{i % 3}", languages[i % 7], i, f"text {i} 漢") for i in range(size)]
    odd = [(5000, None, None, None, None), (5001, "", "", 0, ""), (5002, "-", "alone", 1, "1:x"), (5003, "a", "en", 3, "x" * 100_000)]
    return rows + odd


@pytest.mark.parametrize("span", [1, 2, 12])
def test_matches_plain_recursion_at_any_superblock_size(spark, span):
    rows = documents(60)
    docs = spark.createDataFrame([(*r, "t", 3) for r in rows], SCHEMA).repartition(5)
    altered = F.col("doc_id") % 3 == 0
    found = merkle_manifest(docs, {"n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}, span).collect()
    got = {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], "".join(x[1:] for x in r["proof"])) for r in found}
    assert len(found) == len(rows) and got == manifest(rows)
    for r, row in ((r, next(x for x in rows if x[0] == r["doc_id"])) for r in found):
        wrong = row[0] % 3 == 0 and row[3] is not None
        shown = leaf((*row[:3], row[3] + 1, row[4])) if wrong else leaf(row)
        assert r["verified"] != wrong and r["folded_root"] == fold(shown, r["proof"])


def test_single_rows_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(*r, "t", 3) for r in documents(0)[:1]], SCHEMA)
    only = merkle_manifest(docs).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == [] and only["verified"]
    twice = merkle_manifest(docs.unionAll(docs).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(twice) == 2 and all(r["verified"] and len(r["proof"]) == 1 for r in twice)
    assert merkle_manifest(docs.where("false")).isEmpty()
