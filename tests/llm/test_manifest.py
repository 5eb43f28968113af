"""The manifest's digests and proofs against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hostelry.llm import manifest


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values) -> str:
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[tuple[str, list]], proofs: dict) -> tuple[str, list]:
    """The root of (digest, keys below) nodes; appends (left, right) to the proof of each key."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for i, (_, keys) in enumerate(run):
                for key in keys:
                    proofs.setdefault(key, []).append(("".join(n[0] for n in run[:i]), "".join(n[0] for n in run[i + 1 :])))
        nodes = [(_h("".join(n[0] for n in run)), [k for n in run for k in n[1]]) for run in runs]
    return nodes[0]


def _proved(spark, rows):
    """{id: (leaf, subroot, root, proof)} for (id, group) rows, from the operator and from the plain tree."""
    df = spark.createDataFrame(rows, "id long, grp string").withColumn("leaf", manifest.row_digest([F.col("id"), F.col("grp")]))
    got = {r.id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in manifest.prove_rows(df, "grp", "id", ["id"]).collect()}
    groups, proofs, subroots = {}, {}, {}
    for i, g in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(g, []).append((_leaf((i, g)), [i]))
    tops = [_tree(groups[g], proofs) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    subroots = {k: top[0] for top in tops for k in top[1]}
    root = _tree(tops, proofs)[0]
    return got, {i: (_leaf((i, g)), subroots[i], root, proofs.get(i, [])) for i, g in rows}


@pytest.mark.parametrize("rows", [
    [(7, "a")],
    [(i, "a") for i in range(17)],
    [(i, None if i < 2 else "" if i == 2 else "é" if i < 300 else f"s{i}") for i in range(340)],
], ids=["one row", "one group", "groups of all sizes"])
def test_proofs_equal_a_plain_tree(spark, rows):
    got, expected = _proved(spark, rows)
    assert got == expected


def test_proofs_lead_to_the_root_only_for_unchanged_rows(odd_docs):
    leaf = manifest.row_digest([F.col(c) for c in manifest.FIELDS])
    rows = odd_docs.withColumn("leaf", leaf).withColumn("steps", F.lit("x"))
    proved = manifest.prove_rows(rows, "source", "doc_id", ["doc_id", "steps"])
    folded = proved.select("doc_id", "root", manifest.fold(F.col("leaf"), F.col("proof")).alias("same"),
                           manifest.fold(F.sha2(F.lit("other"), 256), F.col("proof")).alias("other")).collect()
    assert len(folded) == odd_docs.count() and len({r.root for r in folded}) == 1
    assert all(r.same == r.root != r.other for r in folded)


def test_no_rows_give_no_proofs(no_docs):
    assert manifest.prove_rows(no_docs.withColumn("leaf", F.lit("x")), "source", "doc_id", ["doc_id"]).count() == 0


def test_changed_copies_of_documents_are_found(spark, sf_tiny):
    rows = manifest.document_proofs(spark, sf_tiny).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    assert len(rows) == len(docs) and {r.leaf for r in rows} == {_leaf([d[c] for c in manifest.FIELDS]) for d in docs.values()}
    changed = {r.doc_id for r in rows if not r.verified}
    assert 0 < len(changed) < len(rows) / 3 and all(any("A" <= c <= "Z" for c in docs[i].text) for i in changed)
