"""Friendship graph operators: shared friends, friend lists, recommendations,
connected groups, distances, degrees, influence and communities.

Shared friends come from a self-join of the edges on the friend.  Each
(pair, friend) row the join emits is one entry of the output's friend lists, so
the join does no wasted work, but a friend listed by d people gives d(d-1)/2
rows under one key.  Such hot friends are split: their listers are hashed into
``b`` blocks, and each of the b*b block pairs becomes its own join key, so no
task gets more than about ``block_size``^2 pairs of one friend.  Friends below
the threshold are joined as they are.

Iterative algorithms cut their lineage every round with ``checkpoint()``, which
writes to the session's checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.ordering import number_rows
from linemill.operators.skew import join_totals
from linemill.operators.words import concat_per_key
from linemill.session import checkpointed, work_path
from linemill.sources import fs

# Largest number of hot-friend rows shipped to every task as a broadcast table;
# beyond it the degree table is joined with a shuffle instead.
HOT_KEYS_BROADCAST_LIMIT = 200_000
# Rounds of influence scores between two checkpoints.
_STEPS = 4


def clean_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed ``(person, friend)`` rows with a non-null friend."""
    return edges.filter(F.col("friend").isNotNull()).select("person", "friend").distinct()


def shared_friend_rows(edges: DataFrame, block_size: int = 2048) -> DataFrame:
    """``person_a, person_b, friend``: each friend both list, with ``person_a < person_b``.

    ``edges`` must be clean (see ``clean_edges``).
    """
    degree = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("d"))
    # At most |edges| / block_size rows; materialised once for the size check
    # and the join.
    hot = checkpointed(
        degree.filter(F.col("d") > block_size).select(
            "friend", F.ceil(F.col("d") / F.lit(block_size)).cast("int").alias("blocks")
        )
    )
    hot_count = hot.count()
    hot_side = F.broadcast(hot) if hot_count <= HOT_KEYS_BROADCAST_LIMIT else hot
    keyed = (
        edges.join(hot_side, "friend", "left")
        .withColumn("blocks", F.coalesce(F.col("blocks"), F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("person"), F.col("blocks")).cast("int"))
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A left row in block x meets right rows of every block y, and the other way
    # round, so the cell (x, y) holds the pairs with a in x and b in y.
    left = keyed.select(
        "friend", F.col("person").alias("person_a"), F.col("block").alias("x"), F.explode(all_blocks).alias("y")
    )
    right = keyed.select(
        "friend", F.col("person").alias("person_b"), F.explode(all_blocks).alias("x"), F.col("block").alias("y")
    )
    return left.join(right, ["friend", "x", "y"]).filter(F.col("person_a") < F.col("person_b")).select(
        "person_a", "person_b", "friend"
    )


def common_friends(edges: DataFrame, sep: str = " ") -> DataFrame:
    """``person_a, person_b, friends``: sorted shared friends joined by ``sep``.

    Pairs sharing nobody are absent; the two need not list each other.
    """
    rows = shared_friend_rows(clean_edges(edges))
    return concat_per_key(rows, ["person_a", "person_b"], "friend", sep).withColumnRenamed("values", "friends")


def friend_lists(edges: DataFrame, sep: str = " ") -> DataFrame:
    """``person, friends, n_friends``: each person's distinct friends, sorted and joined.

    A person whose rows all have a null friend gets an empty list.
    """
    friends = F.sort_array(F.collect_set("friend"))
    return edges.groupBy("person").agg(
        F.array_join(friends, sep).alias("friends"), F.size(friends).cast("long").alias("n_friends")
    )


def recommendations(edges: DataFrame, k: int = 5, hot_threshold: int = 2048) -> DataFrame:
    """``person, rank, candidate, shared``: up to k people a person does not list,
    ranked by the number of friends both list, then by id.

    Pairs are enumerated only through friends listed by at most ``hot_threshold``
    people.  Friends listed by more ("hot" friends) would make that quadratic, so
    people are grouped by the hot friends they list, and each person looks at the
    groups most like theirs first (see ``_from_hot_friends``).  The result is exact.
    """
    clean = checkpointed(clean_edges(edges))
    degree = clean.groupBy("friend").agg(F.count(F.lit(1)).alias("d"))
    hot_friends = checkpointed(degree.filter(F.col("d") > hot_threshold))
    hot_count = hot_friends.count()
    listed = clean.select("person", F.col("friend").alias("candidate"))
    if hot_count == 0:
        return _rank_candidates(_shared_counts(clean, hot_threshold).join(listed, ["person", "candidate"], "left_anti"), k)
    hot_side = F.broadcast(hot_friends) if hot_count <= HOT_KEYS_BROADCAST_LIMIT else hot_friends
    tagged = clean.join(hot_side, "friend", "left")

    # Each person's hot friends, the least listed first.
    hot_lists = tagged.filter("d is not null").groupBy("person").agg(F.sort_array(F.collect_list(F.struct("d", "friend")))["friend"].alias("hot"))
    hot_lists = checkpointed(hot_lists.withColumn("group", F.to_json("hot")))

    # Pairs sharing at least one ordinary friend, in both directions.
    paired = checkpointed(_shared_counts(tagged.filter("d is null"), hot_threshold))
    both = paired.join(hot_lists.select("person", F.col("hot").alias("hot_p")), "person", "left").join(
        hot_lists.select(F.col("person").alias("candidate"), F.col("hot").alias("hot_c")), "candidate", "left"
    )
    also_hot = F.coalesce(F.size(F.array_intersect("hot_p", "hot_c")), F.lit(0))
    scored = both.select("person", "candidate", (F.col("shared") + F.when(also_hot > 0, also_hot).otherwise(0)).alias("shared"))
    best = _rank_candidates(scored.join(listed, ["person", "candidate"], "left_anti"), k)
    # Nobody gets themselves, people they list, or people already scored once more.
    taken = listed.unionByName(paired.select("person", "candidate")).unionByName(
        hot_lists.select("person", F.col("person").alias("candidate"))
    )
    return _from_hot_friends(hot_lists, best, checkpointed(taken.distinct()), k)


def _from_hot_friends(hot_lists: DataFrame, best: DataFrame, taken: DataFrame, k: int) -> DataFrame:
    """``best`` completed with people who share hot friends only.

    ``hot_lists`` holds ``person, hot, group``: a person's hot friends and a name for that list.
    All members of a group share the same number of hot friends with a person, so only the k
    smallest free ids of a group can rank.

    The search is best-first.  A person starts with groups that share all their hot friends and
    halves that bound in each round, down to two.  It ends once k candidates reach the bound,
    as every group not yet seen stays below it.  Two lists with ``bound`` entries in common
    also share one outside the last ``bound - 1`` of either, so the most listed friends
    are seldom compared.  Who is left over takes the smallest free ids of each hot friend:
    all who share more are known by then.
    """
    members = number_rows(hot_lists.select(F.col("person").alias("candidate"), "group"), ["candidate"], ["group"], "r")
    groups = checkpointed(hot_lists.select("group", "hot", F.size("hot").alias("n")).distinct())
    others = groups.select(F.col("group").alias("other"), F.col("hot").alias("other_hot"), F.col("n").alias("other_n"))
    others = others.select("*", F.posexplode("other_hot").alias("other_at", "friend"))
    longest = groups.agg(F.max("n")).first()[0] or 0
    waiting = checkpointed(hot_lists.select("person", "group", F.size("hot").alias("n")))
    best = checkpointed(best)
    parts = 1
    while longest >= 2 and not waiting.isEmpty():
        bound = lambda parts: F.greatest(F.lit(2), F.ceil(F.col("n") / parts)).cast("int")
        before = F.col("n") + 1 if parts == 1 else bound(parts // 2)
        asking = groups.join(waiting.select("group").distinct(), "group", "left_semi")
        asking = asking.select("group", "hot", "n", bound(parts).alias("bound"), before.alias("before"), F.posexplode("hot").alias("at", "friend"))
        near = asking.filter("at + bound <= n").join(others, "friend").filter("other_at + bound <= other_n")
        near = near.withColumn("common", F.array_intersect("hot", "other_hot")).withColumn("shared", F.size("common"))
        # A pair of groups meets at several friends and counts at the first one.
        near = near.filter("common[0] = friend and shared >= bound and shared < before").select("group", "other", "shared")
        near = waiting.join(near, "group").select("person", F.col("other").alias("group"), "shared")
        best = checkpointed(_rank_candidates(best.drop("rank").unionByName(_first_free(near, members, taken, k)), k))
        reached = best.join(waiting.select("person", bound(parts).alias("bound")), "person").filter("shared >= bound")
        done = reached.groupBy("person").count().filter(F.col("count") >= k)
        waiting = checkpointed(waiting.join(done, "person", "left_anti"))
        if parts * 2 >= longest:
            break
        parts *= 2
    listers = hot_lists.select(F.col("person").alias("candidate"), F.explode("hot").alias("group"))
    numbered = number_rows(listers, ["candidate"], ["group"], "r")
    one_shared = hot_lists.join(waiting, "person", "left_semi").select("person", F.explode("hot").alias("group"), F.lit(1).alias("shared"))
    known = taken.unionByName(best.select("person", "candidate")).distinct()
    return _rank_candidates(best.drop("rank").unionByName(_first_free(one_shared, numbered, known, k)), k)


def _first_free(near: DataFrame, members: DataFrame, taken: DataFrame, k: int) -> DataFrame:
    """``person, candidate, shared``: the k smallest members of each ``person, group`` in ``near`` not taken by the person.

    ``members`` numbers the ``candidate`` ids of each group from 1 (``r``).  At most k more numbers
    than the person has taken are looked at, however large the group is.
    """
    near = checkpointed(near)
    used = taken.join(members, "candidate").join(near, ["person", "group"], "left_semi").select("person", "group", "r")
    counts = used.groupBy("person", "group").agg(F.count(F.lit(1)).alias("n_used"))
    numbers = F.sequence(F.lit(1).cast("long"), F.lit(k) + F.coalesce("n_used", F.lit(0)))
    wanted = near.join(counts, ["person", "group"], "left").select("person", "group", "shared", F.explode(numbers).alias("r"))
    free = top_k_ranks(wanted.join(used, ["person", "group", "r"], "left_anti"), ["person", "group"], "r", k)
    return free.join(members, ["group", "r"]).select("person", "candidate", "shared")


def _shared_counts(edges: DataFrame, block_size: int) -> DataFrame:
    """``person, candidate, shared`` for ordered pairs sharing at least one friend."""
    directed = shared_friend_rows(edges, block_size=block_size).select(
        F.explode(
            F.array(
                F.struct(F.col("person_a").alias("person"), F.col("person_b").alias("candidate")),
                F.struct(F.col("person_b").alias("person"), F.col("person_a").alias("candidate")),
            )
        ).alias("d")
    )
    return directed.groupBy(F.col("d.person").alias("person"), F.col("d.candidate").alias("candidate")).agg(
        F.count(F.lit(1)).alias("shared")
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("person").orderBy(F.col("shared").desc(), F.col("candidate").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("person", F.col("rank").cast("int").alias("rank"), "candidate", F.col("shared").cast("long"))
    )


def top_k_ranks(df: DataFrame, group_by: list[str], rank_col: str, k: int) -> DataFrame:
    """Rows with the k smallest ``rank_col`` values of each group."""
    w = Window.partitionBy(*group_by).orderBy(F.col(rank_col).asc())
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k).drop("_n")


def undirected_links(edges: DataFrame) -> DataFrame:
    """Both directions of every link between two different ids: ``src, dst``."""
    e = edges.filter(F.col("friend").isNotNull() & (F.col("person") != F.col("friend")))
    return (
        e.select(F.col("person").alias("src"), F.col("friend").alias("dst"))
        .unionByName(e.select(F.col("friend").alias("src"), F.col("person").alias("dst")))
        .distinct()
    )


def all_ids(edges: DataFrame) -> DataFrame:
    """Every id in either column: ``id``."""
    return (
        edges.select(F.col("person").alias("id"))
        .unionByName(edges.filter(F.col("friend").isNotNull()).select(F.col("friend").alias("id")))
        .distinct()
    )


def _both_ways(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """``src, dst``: a link for each pair of columns in every row, from one pass over the rows."""
    links = [F.struct(F.col(src).alias("src"), F.col(dst).alias("dst")) for src, dst in ends]
    return rows.select(F.inline(F.array(*links)))


def connected_components(edges: DataFrame) -> DataFrame:
    """``person, component``: the smallest id connected to each id, itself included.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to the smallest id around it, then its smaller ones.  Groups of
    any width shrink to stars around their smallest id in a number of rounds
    that grows with the logarithm of their width.
    """
    ends = ["person", "friend"]
    links = edges.filter("person != friend").select(F.greatest(*ends).alias("src"), F.least(*ends).alias("dst"))
    before = None
    while True:
        both = _both_ways(links, ("src", "dst"), ("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        larger = both.join(least, "src").filter(F.col("dst") > F.col("src"))
        larger = larger.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        least = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = _both_ways(larger.join(least, "src"), ("src", "low"), ("dst", "low"))
        links = checkpointed(smaller.filter("src != dst").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("src").alias("id"), F.col("dst").alias("root"))
    return all_ids(edges).join(roots, "id", "left").select(
        F.col("id").alias("person"), F.coalesce("root", "id").alias("component")
    )


def distances_from(edges: DataFrame, source: str | None = None) -> DataFrame:
    """``person, hops``: fewest links from ``source`` (default: the smallest id) to
    every id reachable from it, breadth first.

    Links go both ways, so whoever is next to one level stands in the level
    before, in the same one or in the next: each round looks at two levels only.
    """
    links = checkpointed(undirected_links(edges))
    if source is None:
        start = all_ids(edges).agg(F.min("id").alias("id")).filter(F.col("id").isNotNull())
    else:
        start = edges.sparkSession.createDataFrame([(source,)], "id string")
    level = checkpointed(start.select("id", F.lit(0).cast("long").alias("hops")))
    seen, levels = level, []
    while not level.isEmpty():
        levels.append(level)
        near = links.join(level.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id")).distinct()
        following = near.join(seen.select("id"), "id", "left_anti").select("id", F.lit(len(levels)).cast("long").alias("hops"))
        following = checkpointed(following)
        seen, level = level.unionByName(following), following
    return reduce(DataFrame.unionByName, levels, level).select(F.col("id").alias("person"), "hops")


def degrees(edges: DataFrame) -> DataFrame:
    """``person, out_degree, in_degree`` over clean edges, for every id in either column."""
    # Each edge counts once for its person (out) and once for its friend (in); a
    # row without a friend counts for nobody but still names its person.
    listed = F.col("friend").isNotNull().cast("int")
    roles = edges.select("person", "friend").distinct().select(
        F.inline(
            F.array(
                F.struct(F.col("person").alias("id"), listed.alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("friend").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        )
    )
    return roles.filter("id is not null").groupBy(F.col("id").alias("person")).agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``person, score``: how influential every id is, listings by influential people counting more (PageRank).

    A person passes ``damping`` of their score on to the friends they list, in equal
    parts, and everyone gets an equal part of the rest.  People who list nobody
    share theirs with everyone, which raises all scores alike, so the rounds leave
    it out and the scores are scaled to a sum of 1 at the end.

    Each score is within ``tolerance`` of the solution, relative to its size:
    rounds go on until no unscaled score, all of which are at least 1, changes by
    more than a quarter of that.  After every ``_STEPS`` rounds the next ones start from
    the combination of their results that leaves the least change.
    """
    listed = checkpointed(clean_edges(edges))
    lists = checkpointed(listed.groupBy("person").agg(F.count(F.lit(1)).alias("n")))
    links = checkpointed(join_totals(listed, lists, "person", "n").select("person", "friend", (damping / F.col("n")).alias("share")))
    scores = all_ids(edges).filter("id is not null").select("id", F.lit(1.0).alias("s0"))
    before = None
    while True:
        for step in range(_STEPS):
            passed = links.join(scores.select(F.col("id").alias("person"), F.col(f"s{step}").alias("s")), "person")
            received = passed.groupBy(F.col("friend").alias("id")).agg(F.sum(F.col("share") * F.col("s")).alias("received"))
            scores = scores.join(received, "id", "left").withColumn(f"s{step + 1}", 1 + F.coalesce("received", F.lit(0.0))).drop("received")
        scores = checkpointed(scores)
        moves = [F.col(f"s{k + 1}") - F.col(f"s{k}") for k in range(_STEPS)]
        products = [F.sum(a * b) for a in moves for b in moves]
        total, change, *found = scores.agg(F.sum(f"s{_STEPS}"), F.max(F.abs(moves[-1])), *products).first()
        if total is None or change <= tolerance / 4:
            return scores.select(F.col("id").alias("person"), (F.col(f"s{_STEPS}") / F.lit(total)).alias("score"))
        weights = np.zeros(_STEPS)
        weights[-1] = 1.0
        if before is None or change < before:
            least = np.linalg.pinv(np.array(found).reshape(_STEPS, _STEPS)).sum(axis=1)
            weights = least / least.sum() if abs(least.sum()) > 0 else weights
        before = change
        combined = sum(float(w) * F.col(f"s{k + 1}") for k, w in enumerate(weights))
        scores = scores.select("id", combined.alias("s0"))


def communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """``person, community``: groups of people with many links among themselves and few to others.

    Groups are found by their modularity, the share of links inside them less the share
    expected by chance (Louvain method): people move to the neighbouring group that
    raises it most, then groups become the members of the next, smaller graph, until a
    level gains less than ``min_gain``.  Links go both ways and count once.  People
    without links are groups of their own.

    All joins are hinted to shuffle: a broadcast passes through the Spark driver, and
    there would be several in each of many rounds.
    """
    links = checkpointed(undirected_links(edges).withColumn("weight", F.lit(1).cast("long")))
    people = all_ids(edges).filter("id is not null").select(F.col("id").alias("person"), F.col("id").alias("community"))
    total = links.agg(F.sum("weight")).first()[0]
    reached = -1.0
    while total:
        rounds = work_path(edges.sparkSession, "communities")
        placed, quality = _moved_to_groups(links, total, rounds)
        if quality < reached + min_gain:
            fs.remove(edges.sparkSession, rounds)
            break
        reached = quality
        joined = people.join(placed.withColumnRenamed("node", "community").hint("merge"), "community", "left")
        people = checkpointed(joined.select("person", F.coalesce("group", "community").alias("community")))
        ends = [placed.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group")).hint("merge") for end in ("src", "dst")]
        grouped = links.join(ends[0], "src").join(ends[1], "dst").groupBy("src_group", "dst_group").agg(F.sum("weight").alias("weight"))
        links = checkpointed(grouped.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"), "weight"))
        fs.remove(edges.sparkSession, rounds)
    return people


def _moved_to_groups(links: DataFrame, total: int, folder: str, min_gain: float = 0.01) -> tuple[DataFrame, float]:
    """``node, group`` after moves that raise the modularity, and the modularity reached.

    A random half of all nodes moves in each round, as neighbours that move at the same
    time would keep changing places.  Rounds end when two of them gain less than ``min_gain``.
    Each is written below ``folder``: a checkpoint would keep the size that Spark expects of
    its joins, which multiplies from round to round until planning takes longer than the work.
    """
    inside = F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0))
    nodes = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"), inside.alias("inside"))
    placed = checkpointed(nodes.withColumn("group", F.col("node")))
    between = links.filter("src != dst")
    best, qualities = placed, []
    while True:
        sizes = placed.groupBy(F.col("group").alias("choice")).agg(F.sum("degree").alias("size"))
        near = between.join(placed.select(F.col("node").alias("dst"), F.col("group").alias("choice")).hint("merge"), "dst")
        own = placed.select("node", F.col("group").alias("choice"), F.lit(0).cast("long").alias("weight"))
        choices = near.select(F.col("src").alias("node"), "choice", "weight").unionByName(own)
        choices = choices.groupBy("node", "choice").agg(F.sum("weight").alias("weight"))
        choices = choices.join(sizes.hint("merge"), "choice").join(placed.hint("merge"), "node")
        stays = F.col("choice") == F.col("group")
        others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("weight") - F.col("degree") * (others / F.lit(float(total)))
        ranked = choices.groupBy("node", "degree", "inside", "group").agg(
            F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "choice"))["choice"].alias("choice"),
            F.max(F.when(stays, F.col("weight"))).alias("kept"),
            F.max(F.when(stays, F.col("size"))).alias("size"),
        )
        ranked.write.parquet(f"{folder}/{len(qualities)}")
        ranked = links.sparkSession.read.parquet(f"{folder}/{len(qualities)}")
        by_chance = F.col("degree") / F.lit(float(total)) * (F.col("size") / F.lit(float(total)))
        quality = ranked.agg(F.sum(F.col("kept") + F.col("inside")) / total - F.sum(by_chance)).first()[0]
        if not qualities or quality > max(qualities):
            best = placed
        qualities.append(quality)
        if len(qualities) > 2 and quality < qualities[-3] + min_gain:
            return best.select("node", "group"), max(qualities)
        moves = F.pmod(F.xxhash64("node", F.lit(len(qualities))), F.lit(2)) == 0
        placed = ranked.select("node", "degree", "inside", F.when(moves, F.col("choice")).otherwise(F.col("group")).alias("group"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``person_a, person_b``: pairs of different people who list each other."""
    # Distinct edges give an unordered pair at most two rows, one per direction.
    pairs = (
        clean_edges(edges)
        .filter(F.col("person") != F.col("friend"))
        .select(F.least("person", "friend").alias("person_a"), F.greatest("person", "friend").alias("person_b"))
    )
    return pairs.groupBy("person_a", "person_b").count().filter(F.col("count") == 2).select("person_a", "person_b")
