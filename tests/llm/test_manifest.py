"""The manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest

from tessera.llm import manifest
from tessera.llm.manifest import document_proofs, folded, merkle_manifest, path_digest
from tessera.sources.tables import read_table


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of a list of hashes, and for each the (before, after) of every level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, own):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            path.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        own = [i // 16 for i in own]
    return nodes[0], paths


def found(df):
    return [(r[0], r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in df.collect()]


def key(row):
    return row[0] is not None, row[0] or 0, row[1:]


@pytest.mark.parametrize("digits", [1, 3])
def test_equals_a_plain_tree_for_groups_of_every_height(spark, monkeypatch, digits):
    # One digit to a block makes small groups climb through several rounds of blocks.
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "_BITS", 4 * digits)
    rows = [(i * 7 % 5000, group, f"É {i}" if i % 3 else None)
            for group, n in (("b", 1), ("é", 2), (None, 16), ("a", 17), ("", 256), ("z", 300)) for i in range(n)]
    rows += [(1, f"one of many {i}", "x") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(3)
    got = merkle_manifest(df, ["doc_id", "source", "text"])
    assert sorted(found(got), key=key) == sorted(expected_rows(rows), key=key)
    assert got.where(folded("leaf", got.path) == got.root).count() == len(rows)


def expected_rows(rows):
    out, groups = [], {}
    for i, group, text in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf_of(i, group, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    for g, up in zip(order, above):
        for (has, i, leaf), path in zip(sorted(groups[g]), trees[g][1]):
            out.append((i if has else None, leaf, trees[g][0], root, path + up))
    return out


def test_odd_rows(spark):
    rows = [(None, "a", "x"), (None, "a", None), (3, "a", ""), (3, "a", ""), (3, None, "y"), (2, "a", "long " * 100_000)]
    df = spark.createDataFrame([(*r, "z", "z") for r in rows], "doc_id bigint, source string, text string, node string, n string")
    got = merkle_manifest(df, ["doc_id", "source", "text"])
    assert sorted(found(got), key=key) == sorted(expected_rows(rows), key=key)
    assert merkle_manifest(df.limit(0), ["doc_id", "source", "text"]).collect() == []
    alone = merkle_manifest(df.limit(1), ["doc_id", "source", "text"]).first()
    assert (alone.leaf, alone.path) == (alone.subroot, []) and alone.root == alone.leaf


def test_only_changed_documents_fail(spark, sf0001):
    got = {r.doc_id: r for r in document_proofs(spark, sf0001).collect()}
    from zlib import crc32

    rows = read_table(spark, sf0001, "documents").collect()
    assert len(got) == len(rows)
    order = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    assert len({r.root for r in got.values()}) == 1 and len({r.subroot for r in got.values()}) == len(order)
    for r in rows:
        changed = crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in r.text or "")
        assert got[r.doc_id].verified == (not changed)
        assert got[r.doc_id].leaf == leaf_of(r.doc_id, r.source, r.lang, r.n_chars, r.text)


def test_the_hash_of_a_proof_reads_upwards(spark):
    rows = [(i, "a", "x") for i in range(18)] + [(0, "b", "y")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = merkle_manifest(df, ["doc_id", "source", "text"])
    paths = {r[1]: r[4] for r in expected_rows(rows)}
    for r in got.select("leaf", path_digest(got.path).alias("proof")).collect():
        assert r.proof == h(*[part for level in paths[r.leaf] for part in level])
