"""Cycles, orphans and deep branches, and texts cut to a number of bytes, against plain Python."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.casts import fit_bytes
from tessera.operators.hierarchy import ancestor_pairs, unreached_nodes
from tessera.plans.load_jobs import BYTE_LIMITS, byte_limited_load
from tessera.plans.org_jobs import pu_hierarchy_expand, pu_hierarchy_gaps, unit_parents
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table


def expected(parents, max_depth):
    """(node, reason, repair, level) of every node a walk from the roots misses, by following each parent in turn."""
    out = set()
    for node in parents:
        met = [node]
        while parents[met[-1]] is not None and parents[met[-1]] in parents and parents[met[-1]] not in met:
            met.append(parents[met[-1]])
        up = parents[met[-1]]
        if up is None and len(met) > max_depth:
            out.add((node, "too_deep", met[len(met) - max_depth - 1], len(met)))
        elif up is not None and up not in parents:
            out.add((node, "orphan", met[-1], None))
        elif up is not None:
            out.add((node, "cycle", min(met[met.index(up):]), None))
    return out


TREE = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 20: 99, 21: 20, 30: 30, 31: 30, 40: 41, 41: 42, 42: 40, 43: 42, 44: 43, 39: 44,
        **{100 + i: 100 + (i + 1) % 7 for i in range(7)}, 200: 106, 201: 200}


@pytest.mark.parametrize("depth", [1, 3, 6, 10])
def test_missed_nodes_and_what_to_repair(spark, depth):
    edges = spark.createDataFrame(list(TREE.items()), "n int, p int")
    got = unreached_nodes(edges, "n", "p", depth).collect()
    assert {tuple(r) for r in got} == expected(TREE, depth) and len(got) == len(expected(TREE, depth))


def test_the_cost_of_a_cycle_does_not_grow_with_the_table(spark):
    sizes = []
    for others in (50, 400):
        edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), *((10 + i, None) for i in range(others))], "n int, p int")
        tops = edges.where("p is null").select("n")
        sizes.append(ancestor_pairs(edges, "n", "p", tops).where("n < 10").count())
    assert sizes[0] == sizes[1] < 20


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_units_are_either_reached_or_explained(spark, request, tables):
    base = request.getfixturevalue(tables)
    parents = {r.pu_id: r.parent_pu_id for r in unit_parents(read_table(spark, base, "pu_versions")).collect()}
    got = {tuple(r) for r in pu_hierarchy_gaps(spark, base).collect()}
    assert got == expected(parents, 10)
    reached = {r.pu_id for r in pu_hierarchy_expand(spark, base).select("pu_id").collect()}
    assert reached == set(parents) - {r[0] for r in got}


def cut(text, limit):
    while text is not None and len(text.encode()) > limit:
        text = text[:-1]
    return text


def test_no_character_is_broken_at_any_offset(spark):
    texts = [None, "", "plain text", "\t x ", *("a" * i + c * 5 for i in range(5) for c in "éあ🙂a")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for limit in (1, 2, 3, 4, 5, 9, 100):
        got = rows.select("t", fit_bytes(F.col("t"), limit).alias("v")).collect()
        assert [(r.t, r.v) for r in got] == [(r.t, cut(r.t, limit)) for r in got]


def test_names_are_stored_within_their_limits(spark, odd):
    target = workspace_path(spark, "names")
    got = byte_limited_load(spark, odd, target).collect()
    log = {r.column_name: (r.rows, r.cut) for r in spark.read.parquet(f"{target}__runs").collect()}
    for table, key, column, limit in BYTE_LIMITS:
        name = f"{table}.{column}"
        stored = sorted(((r.id, r.value or "", r.bytes, r.cut) for r in got if r.column_name == name), key=str)
        source = [(r[0], r[1]) for r in read_table(spark, odd, table).select(key, column).collect()]
        assert stored == sorted(((i, cut(t, limit) or "", None if t is None else len(cut(t, limit).encode()),
                                  cut(t, limit) != t) for i, t in source), key=str)
        assert log[name] == (len(source), sum(t is not None and cut(t, limit) != t for _, t in source)) and log[name][1] > 0
