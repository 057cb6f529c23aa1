"""Friendship graph operators on invented edges, including a hub friend."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np

from linemill.operators import graph


def test_common_friends_example(spark):
    edges = spark.createDataFrame(
        [("A", "X"), ("A", "Y"), ("B", "X"), ("B", "Y"), ("B", "Z"), ("C", "Z"), ("C", "Z"), ("D", None)],
        "person string, friend string",
    )
    got = sorted(tuple(r) for r in graph.common_friends(edges).collect())
    assert got == [("A", "B", "X Y"), ("B", "C", "Z")]


def _brute_pairs(edges):
    listers = defaultdict(set)
    for p, f in edges:
        if f is not None:
            listers[f].add(p)
    shared = defaultdict(set)
    for f, ps in listers.items():
        for a, b in itertools.combinations(sorted(ps), 2):
            shared[(a, b)].add(f)
    return shared


def test_hot_friend_is_split_into_blocks_without_changing_the_answer(spark):
    rnd = random.Random(5)
    people = [f"u{i:03d}" for i in range(120)]
    edges = [(p, "hub") for p in people] + [(rnd.choice(people), rnd.choice(people)) for _ in range(300)]
    df = spark.createDataFrame(edges, "person string, friend string")
    rows = graph.shared_friend_rows(graph.clean_edges(df), block_size=16).collect()
    got = defaultdict(set)
    for r in rows:
        got[(r["person_a"], r["person_b"])].add(r["friend"])
    assert len(rows) == sum(len(v) for v in got.values())
    assert got == _brute_pairs(edges)


def test_components_and_distances(spark):
    edges = spark.createDataFrame(
        [("b", "c"), ("c", "d"), ("d", "b"), ("e", "f"), ("a", "b"), ("g", None), ("h", "h")],
        "person string, friend string",
    )
    comps = dict(tuple(r) for r in graph.connected_components(edges).collect())
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g", "h": "h"}
    hops = dict(tuple(r) for r in graph.distances_from(edges).collect())
    assert hops == {"a": 0, "b": 1, "c": 2, "d": 2}


def test_recommendations_degrees_and_mutual_pairs(spark):
    edges = spark.createDataFrame(
        [("p", "x"), ("p", "y"), ("q", "x"), ("q", "y"), ("r", "x"), ("p", "r"), ("r", "p"), ("r", "p"), ("s", "s")],
        "person string, friend string",
    )
    recs = sorted(tuple(r) for r in graph.recommendations(edges).collect())
    assert recs == [("p", 1, "q", 2), ("q", 1, "p", 2), ("q", 2, "r", 1), ("r", 1, "q", 1)]
    degrees = {r["person"]: (r["out_degree"], r["in_degree"]) for r in graph.degrees(edges).collect()}
    assert degrees["p"] == (3, 1) and degrees["x"] == (0, 3) and degrees["s"] == (1, 1)
    assert [tuple(r) for r in graph.mutual_pairs(edges).collect()] == [("p", "r")]
    lists = {r["person"]: (r["friends"], r["n_friends"]) for r in graph.friend_lists(edges).collect()}
    assert lists["p"] == ("r x y", 3) and lists["r"] == ("p x", 2)


def _brute_recommendations(edges, k=5):
    clean = {(p, f) for p, f in edges if f is not None}
    friends = defaultdict(set)
    for p, f in clean:
        friends[p].add(f)
    out = {}
    for p in friends:
        scores = []
        for c in friends:
            if c == p or (p, c) in clean:
                continue
            shared = len(friends[p] & friends[c])
            if shared:
                scores.append((-shared, c))
        out[p] = [(i + 1, c, -s) for i, (s, c) in enumerate(sorted(scores)[:k])]
    return {p: v for p, v in out.items() if v}


def test_recommendations_with_hot_friends_match_brute_force(spark):
    rnd = random.Random(9)
    people = [f"p{i:03d}" for i in range(60)]
    hubs = ["hub_a", "hub_b", "hub_c"]
    edges = []
    for p in people:
        edges += [(p, h) for h in hubs if rnd.random() < 0.7]
        edges += [(p, rnd.choice(people)) for _ in range(rnd.randint(0, 4))]
    edges += [("p001", "p001"), ("p002", None), ("p003", "hub_a")]
    df = spark.createDataFrame(edges, "person string, friend string")
    want = _brute_recommendations(edges)
    for threshold in (2, 5, 1000):
        got = defaultdict(list)
        for r in graph.recommendations(df, hot_threshold=threshold).collect():
            got[r["person"]].append((r["rank"], r["candidate"], r["shared"]))
        assert {p: sorted(v) for p, v in got.items()} == want, threshold


def test_recommendations_with_many_hot_friends_in_varied_lists_match_brute_force(spark):
    rnd = random.Random(4)
    people, hubs = [f"p{i:03d}" for i in range(150)], [f"hub{i:03d}" for i in range(200)]
    edges = [(p, h) for i, p in enumerate(people) for h in rnd.sample(hubs, (1, 2, 9, 40)[i % 4])]
    # Some who list the same, one hub that nearly all list, and few ordinary friends.
    edges += [(f"same{i}", h) for i in range(12) for h in hubs[:7]] + [(p, "everyone") for p in people[5:]]
    edges += [(rnd.choice(people), rnd.choice(people)) for _ in range(40)]
    df = spark.createDataFrame(edges, "person string, friend string")
    got = defaultdict(list)
    for r in graph.recommendations(df, hot_threshold=2).collect():
        got[r["person"]].append((r["rank"], r["candidate"], r["shared"]))
    assert {p: sorted(v) for p, v in got.items()} == _brute_recommendations(edges)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(f"p{i:03}", f"p{i + 1:03}") for i in range(60)], "person string, friend string")
    assert {r["component"] for r in graph.connected_components(edges).collect()} == {"p000"}


def _solved_influence(edges, damping=0.85):
    """PageRank by solving its equations."""
    ids = sorted({p for p, _ in edges} | {f for _, f in edges if f is not None})
    lists = defaultdict(set)
    for p, f in edges:
        if f is not None:
            lists[p].add(f)
    passed = np.full((len(ids), len(ids)), 1 / len(ids))
    for k, p in enumerate(ids):
        if lists[p]:
            passed[:, k] = [(f in lists[p]) / len(lists[p]) for f in ids]
    scores = np.linalg.solve(np.eye(len(ids)) - damping * passed, np.full(len(ids), (1 - damping) / len(ids)))
    return dict(zip(ids, scores))


def test_influence_solves_its_equations(spark, small_tables, odd_tables):
    ring = [(f"r{k}", f"r{(k + 1) % 30}") for k in range(30)] + [("r0", "r0"), ("x", None), ("x", None), ("r3", "hub"), ("y", "hub")]
    tables = [spark.read.parquet(os.path.join(t, "friend_edges.parquet")) for t in (small_tables, odd_tables)]
    for df in (spark.createDataFrame(ring, "person string, friend string"), *tables):
        got = {r["person"]: r["score"] for r in graph.influence(df).collect()}
        want = _solved_influence([tuple(r) for r in df.collect()])
        assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
        assert max(abs(got[p] / want[p] - 1) for p in want) < 1e-4


def test_people_without_friends_have_a_degree(spark):
    edges = spark.createDataFrame([("a", None), ("b", "b"), ("b", None), ("b", "c"), ("b", "c")], "person string, friend string")
    assert sorted(tuple(r) for r in graph.degrees(edges).collect()) == [("a", 0, 0), ("b", 2, 1), ("c", 0, 1)]


def _modularity(links, group):
    """Of a grouping, given each link once."""
    inside, ends = defaultdict(int), defaultdict(int)
    for a, b in links:
        ends[group[a]] += 1
        ends[group[b]] += 1
        inside[group[a]] += group[a] == group[b]
    return sum(inside[g] / len(links) - (ends[g] / (2 * len(links))) ** 2 for g in ends)


def _louvain(links):
    """The plain method, one person after another."""
    weights = defaultdict(lambda: defaultdict(int))
    for a, b in links:
        weights[a][b] += 1
        weights[b][a] += 1
    member = {a: a for a in weights}
    while True:
        degree = {a: sum(near.values()) for a, near in weights.items()}
        total, group, size, moved = sum(degree.values()), {a: a for a in weights}, dict(degree), True
        merged = False
        while moved:
            moved = False
            for a in sorted(weights):
                near = defaultdict(int, {group[a]: 0})
                for b, w in weights[a].items():
                    near[group[b]] += w * (a != b)
                size[group[a]] -= degree[a]
                gain = {g: w - degree[a] * size[g] / total for g, w in near.items()}
                best = max(sorted(gain), key=gain.get)
                if gain[best] > gain[group[a]] + 1e-9:
                    group[a], moved, merged = best, True, True
                size[group[a]] += degree[a]
        if not merged:
            return member
        member = {a: group[g] for a, g in member.items()}
        smaller = defaultdict(lambda: defaultdict(int))
        for a, near in weights.items():
            for b, w in near.items():
                smaller[group[a]][group[b]] += w
        weights = smaller


def test_communities_are_as_good_as_those_of_the_plain_method(spark, small_tables, odd_tables):
    cliques = [(f"{c}{i}", f"{c}{j}") for c in "abcdef" for i in range(6) for j in range(i)]
    ring = cliques + [(f"{c}0", f"{d}1") for c, d in zip("abcdef", "bcdefa")] + [("alone", None), ("self", "self"), ("a0", "a1")]
    frames = [spark.read.parquet(os.path.join(t, "friend_edges.parquet")) for t in (small_tables, odd_tables)]
    for df in (spark.createDataFrame(ring, "person string, friend string"), *frames):
        rows = [tuple(r) for r in df.collect()]
        links = sorted({(min(r), max(r)) for r in rows if None not in r and r[0] != r[1]})
        found = [tuple(r) for r in graph.communities(df).collect()]
        group = dict(found)
        assert len(found) == len(group) and group.keys() == {i for r in rows for i in r if i is not None}
        assert _modularity(links, group) > _modularity(links, _louvain(links)) - 0.05
        linked = {i for link in links for i in link}
        alone = [g for i, g in group.items() if i not in linked]
        assert len(set(alone)) == len(alone) and not set(alone) & {group[i] for i in linked}
    assert graph.communities(frames[0].filter("false")).isEmpty()


def test_communities_broadcast_nothing(spark):
    cliques = [(f"{c}{i}", f"{c}{j}") for c in "abc" for i in range(4) for j in range(i)]
    edges = spark.createDataFrame(cliques + [("a0", "b1"), ("b0", "c1")], "person string, friend string")
    most = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(most)
    spark.conf.set(most, "1")
    try:
        groups = graph.communities(edges).groupBy("community").count().collect()
    finally:
        spark.conf.set(most, before)
    assert [r["count"] for r in groups] == [4, 4, 4]
