"""SimHash fingerprints and groups against a plain computation over all pairs."""

import random
from collections import Counter

import xxhash

from tessera.llm.components import connected_components
from tessera.llm.simhash import keep_one_of_each_group, linked_fingerprints, near_duplicates


def plain_fingerprint(text, width=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = lowered.encode().split()
    shingles = [b" ".join(found[i:i + width]) for i in range(max(1, len(found) - width + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    """Smallest reachable node of each node, by repeated sweeps over all pairs."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def sample_texts():
    """Texts with several slightly changed copies each, and odd ones."""
    rng = random.Random(3)
    vocabulary = ["Wort", "élan", "to", "be", "OR", "not", "x9", "É"]
    texts = [None, "", " \t\n", "one", "One  two", "one two three"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(60, 150))]
        texts.append(" ".join(base))
        for _ in range(4):
            base[rng.randrange(len(base))] = "changed"
            texts.append("  ".join(base))
    return texts + [texts[10]] * 5


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = sample_texts()
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, node bigint")
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(groups.values())) < len(set(prints))
    got = near_duplicates(rows).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component) for r in got} == {
        i: (prints[i], groups[i]) for i in range(len(texts))}
    kept = keep_one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_find_every_pair_for_each_distance(spark):
    rng = random.Random(4)
    prints = {0, 2**64 - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(9)}
    prints = sorted(prints)
    table = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)],
                                  "node bigint, fingerprint bigint")
    for bits in (0, 1, 3, 7):
        expected = {(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints[:i]) if (p ^ q).bit_count() <= bits}
        assert {(r.a, r.b) for r in linked_fingerprints(table, bits).collect()} == expected


def test_repeated_ids_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "b c d"), (1, "b c d"), (None, "b c d"), (None, "q r s"), (None, "q r s"), (2, "B C D"),
                                  (2, "other words here"), (2, None), (3, "")], "doc_id bigint, text string")
    assert sorted(map(str, keep_one_of_each_group(rows).collect())) == [
        "Row(doc_id=1, text='b c d')", "Row(doc_id=2, text='other words here')", "Row(doc_id=2, text=None)",
        "Row(doc_id=None, text='q r s')"]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_links_run_through_rows_without_an_id_and_not_through_shared_ids(spark):
    texts = sample_texts()
    # Every third row has no id, and far-apart rows share one.
    ids = [None if i % 3 == 0 else i % 20 for i in range(len(texts))]
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    members = {}
    for i, group in groups.items():
        members.setdefault(group, []).append(ids[i])
    least = {g: min((i for i in found if i is not None), default=None) for g, found in members.items()}
    rows = spark.createDataFrame([(i, t) for i, t in zip(ids, texts)], "doc_id bigint, text string")
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component) for r in near_duplicates(rows).collect())
    assert got == Counter((i, p, least[groups[n]]) for n, (i, p) in enumerate(zip(ids, prints)))
    assert keep_one_of_each_group(rows).count() == len(members)


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(30)] + [(101, 100)]
    cycle = [(200 + i, 200 + (i + 1) % 5) for i in range(5)]
    links = spark.createDataFrame([*chain, *star, *cycle, (7, 7), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, **{200 + i: 200 for i in range(5)}}
