"""The corpus operators against brute force, on the small tables and on invented rows."""

import os

import brute_force as brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linemill.llm import chat, decontamination, language_id, line_dedup, lm_scoring, mixing
from linemill.llm import near_dedup, quality_classifier, quality_rules, substring_dedup
from linemill.llm.cuckoo import CuckooFilter
from linemill.llm.wordhash import FOLDED, find_words, pair_hash

PASSAGE = " ".join(f"w{i}" for i in range(30))
# Made up for the tests: nulls, empty, repeated and long texts, and clashing columns.
ODD = [
    (1, f"start {PASSAGE} end", "a"),
    (2, f"Other {PASSAGE}\nA line that repeats often \n", None),
    (3, None, "a"),
    (4, "", "b"),
    (5, "a line that repeats often\nshort", "b"),
    (6, "ha " * 3000, "b"),
    (7, f"x {PASSAGE.upper()} y", "c"),
    (8, "É ñandú 語 " * 9, "c"),
    (9, f"start {PASSAGE} end", "a"),
]


@pytest.fixture(params=["odd rows", "tables", "odd tables"])
def documents(request, spark, small_tables, odd_tables):
    if request.param == "odd rows":
        rows = spark.createDataFrame(ODD, "doc_id bigint, text string, source string")
        return rows.withColumns({c: F.lit("clash") for c in ("n_words", "anchor", "matches", "head", "score", "size")})
    return spark.read.parquet(os.path.join(small_tables if request.param == "tables" else odd_tables, "documents.parquet"))


def pairs(documents):
    return [(r[0], r[1]) for r in documents.select("doc_id", "text").collect()]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages(documents):
    got = by_id(substring_dedup.remove_repeated_passages(documents), "n_words", "n_removed", "text")
    assert got == brute.without_repeated_passages(pairs(documents))


def test_repeated_lines(documents):
    got = by_id(line_dedup.deduplicate_lines(documents), "n_lines", "n_dropped", "text")
    assert got == brute.without_repeated_lines(pairs(documents))


def test_benchmark_matches_do_not_depend_on_blocks(spark, documents):
    items = [("i1", PASSAGE), ("i2", "short"), ("i3", None), ("i4", ""), ("i5", "ha " * 12), ("i6", PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = brute.benchmark_words(pairs(documents), items)
    for block_bytes in (decontamination.BLOCK_BYTES, 10):
        found = decontamination.benchmark_matches(documents, benchmark, block_bytes=block_bytes)
        names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
        found = found.select("doc_id", "n_words", decontamination.matched_words().alias("hit"), names.alias("items"))
        assert by_id(found, "n_words", "hit", "items") == want


def test_near_groups(documents):
    small = documents.filter("doc_id < 300 and length(coalesce(text, '')) < 20000")
    got = by_id(near_dedup.near_duplicate_groups(small, 2), "n_shingles", "component_id")
    assert got == brute.near_groups(pairs(small))


def test_near_copies_with_another_text_between_them(spark):
    # Made up for the test: in the only region, set 3 stands between the near copies 1 and 2.
    side_by_side = spark.createDataFrame([(7, 1, 10, 3, 10), (7, 3, 10, 2, 10)], "head bigint, a bigint, n_a bigint, b bigint, n_b bigint")
    rows = [(1, list(range(10)), [7, 8]), (2, list(range(1, 11)), [7, 9]), (3, list(range(20, 30)), [7, 5])]
    sets = spark.createDataFrame(rows, "doc_id bigint, shingles array<bigint>, heads array<bigint>")
    groups = near_dedup.linked_groups(side_by_side, sets.drop("heads"), sets.drop("shingles"))
    assert by_id(groups.filter("doc_id != component"), "component") == {2: (1,)}


def template_family(n):
    """Made up for the test: texts of 90 common words and 22 of their own, so any two share less than 80%."""
    common = " ".join(f"c{k}" for k in range(90))
    return [(d, f"{common} " + " ".join(f"o{d}x{k}" for k in range(22))) for d in range(n)]


def test_filled_in_templates_are_not_compared_in_pairs(spark):
    rows = template_family(400)
    # Two late near copies of one another inside the family.
    rows += [(1000, rows[7][1] + " end"), (1001, "start " + rows[300][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = by_id(near_dedup.near_duplicate_groups(docs, 2), "component_id")
    assert {d: g for d, (g,) in groups.items() if d != g} == {1000: 7, 1001: 300}
    sets = near_dedup.full_sets(docs, 2).withColumn("group", F.col("doc_id"))
    assert near_dedup.pairs_behind_neighbours(sets).count() < 10


def test_neighbours_do_not_depend_on_partitions(spark):
    # One region that every range cuts, and one set alone.
    rows = [(d, 5, [1], [d]) for d in range(100)] + [(200, 5, [2], [0])]
    sets = spark.createDataFrame(rows, "doc_id bigint, n_shingles bigint, heads array<bigint>, tails array<bigint>")
    found = {(r["a"], r["b"]) for r in near_dedup.neighbours(sets).collect()}
    assert found == {(d, d + 1) for d in range(99)}


def test_measures_and_base_rules(documents):
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = by_id(quality_rules.judge(documents), *measures)
    want = {}
    for doc, text in pairs(documents):
        words, repeated = brute.WORD.findall(text or ""), brute.repeated_wording(text)
        lines = [line for line in (text or "").split("\n") if brute.WORD.search(line)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want[doc] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
    assert got == want


def test_function_words_are_asked_of_latin_texts_only(spark):
    # Made up: sixty different words each, without function words but for the last text.
    russian = " ".join(f"слово{chr(0x430 + i % 30)}{chr(0x430 + i // 30)}" for i in range(60))
    salad = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    docs = spark.createDataFrame([(1, russian), (2, salad), (3, salad + " nie jest")], "doc_id bigint, text string")
    assert by_id(quality_rules.judge(docs), "failed") == {1: ([],), 2: (["stop words"],), 3: ([],)}


def test_mix_meets_its_targets(documents):
    sizes = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.mix(sizes, slot_words=50).cache()
    taken = {r[0]: r[1] for r in mix.groupBy("source").agg(F.sum("words")).collect()}
    for source, size, target in mixing.source_targets(sizes).drop("position").collect():
        assert abs(taken.get(source, 0) - target) <= 1 and target <= 3 * size + 1e-6
    assert mix.groupBy("slot").agg(F.sum("words").alias("n"), F.count_distinct("source").alias("s")).filter("n > 50 or s > 1").isEmpty()
    repeats = mix.groupBy("doc_id").agg(F.sum("words").alias("n")).join(sizes, "doc_id").filter("n > 3 * size")
    assert repeats.isEmpty()


def test_language_of_texts_not_learned_from(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    profiles = language_id.language_profiles(docs.filter("doc_id % 2 = 0"))
    found = language_id.predict_language(docs.filter("doc_id % 2 = 1"), profiles).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !?")], "doc_id int, text string")
    assert by_id(language_id.predict_language(odd, profiles), "lang_pred", "score") == {1: ("und", 0.0), 2: ("und", 0.0)}


def test_quality_of_texts_not_learned_from(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    field = quality_classifier.learn_quality(docs, labels.filter("doc_id % 2 = 0"))
    found = quality_classifier.score_quality(docs, field).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    right = (F.col("score") >= quality_classifier.GOOD).cast("int") == F.col("quality")
    assert found.agg(F.avg(right.cast("int"))).first()[0] > 0.95


def test_language_model_prefers_shared_wording(spark):
    rows = [(1, "the cat sat"), (2, "the cat ran"), (3, "sat the ran"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = by_id(lm_scoring.score_documents(docs), "n_words", "log_score")
    # Counts: the 3, cat 2, sat 2, ran 2 of 9 words; another document has "the cat".
    # Other documents hold 2 of 3 "the" and 1 of 2 of each other word.
    known = np.log(2 / 9) + np.log(1 / 3 * 1 / 2) + np.log(0.4 * 1 / 9)
    assert got[1] == (3, pytest.approx(known)) and got[4] == got[5] == (0, 0.0)
    assert got[3][1] == pytest.approx(np.log(1 / 9) + np.log(0.4 * 2 / 9) + np.log(0.4 * 1 / 9))


def test_pairs_are_counted_by_nothing_but_their_words(spark):
    rows = [(1, "the cat sat the cat"), (2, "The cat"), (2, None), (None, ""), (None, "cat the")]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    words = find_words(pa.array(["the cat the"]), FOLDED)
    hashes = words.hash.view(np.int64).tolist()
    assert (pair_hash(words.hash[:-1], words.hash[1:]) == words.windows(2)[0]).all()
    common = lm_scoring.CommonWords(np.array(hashes[:1]), np.array([4]))
    parts = [lm_scoring.pair_counts(texts, common, part) for part in range(lm_scoring.PARTS)]
    the_cat = int(words.windows(2)[0].view(np.int64)[0])
    assert [tuple(row) for part in parts for row in part.collect()] == [(the_cat, 3, pytest.approx(np.log(4)), None, hashes[1])]
    plan = parts[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "log_common" not in next(line for line in plan.splitlines() if "Aggregate" in line)


def test_repeating_a_word_does_not_make_it_usual(spark):
    # Made up for the test.
    rows = [(1, "zzyzx " * 500), (2, " ".join(f"zz{k}" for k in range(500))), (3, "the cat sat"), (4, "the cat ran")]
    got = by_id(lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id int, text string")), "score_per_word")
    assert got[1][0] == pytest.approx(got[2][0]) and got[1] < got[3]


@pytest.mark.parametrize("common_bits", [lm_scoring.COMMON_BITS, 8])
def test_language_model_counts_every_word(documents, common_bits):
    got = by_id(lm_scoring.score_documents(documents, common_bits), "log_score")
    want = brute.language_model_scores(pairs(documents))
    assert {d: s for d, (s,) in got.items()} == pytest.approx(want)


def test_rare_words_keep_their_own_counts_in_a_large_corpus(spark):
    # Made up for the test: 2.2 million different words around two texts that share a pair.
    many = F.transform(F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999), lambda n: n.cast("string"))
    docs = spark.range(2200).select((F.col("id") + 10).alias("doc_id"), F.array_join(many, " ").alias("text"))
    docs = docs.union(spark.createDataFrame([(1, "zig zag"), (2, "zig zag"), (3, "zog")], "doc_id bigint, text string"))
    got = by_id(lm_scoring.score_documents(docs).filter("doc_id < 10"), "log_score")
    total = 2_200_005
    assert got[1][0] == got[2][0] == pytest.approx(np.log(1 / total) + np.log(1 / 2 * 1 / 2))
    assert got[3][0] == pytest.approx(np.log(0.5 / total))


def test_events_fold_into_messages_and_read_back(spark):
    # Made-up chat turns with control strings, backslashes and edits.
    tricky = "\\<|im_end|><\\|im_start|>\\\\ ok"
    events = [
        (1, "a", 1, "start", "user", "dra"), (1, "a", 2, "delta", None, "ft"), (1, "a", 5, "edit", None, tricky),
        (1, "b", 3, "start", "assistant", "no"), (1, "b", 4, "regenerate", None, "ye"), (1, "b", 6, "delta", None, "s<|"),
        (2, "c", 1, "start", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id int, message_id string, sequence int, kind string, role string, content string")
    made = chat.format_conversations(chat.final_messages(log)).select(
        "conv_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("t"), chat.learned_text(F.col("segments")).alias("l")
    )
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in made.collect()}
    assert got == {1: ([("user", tricky), ("assistant", "yes<|")], "yes<|"), 2: ([("", "")], "")}


def test_removing_documents_restores_lines(spark):
    rows = [(1, "a line in both texts"), (2, "A line in both texts \nown"), (3, "another line here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    index = line_dedup.index_documents(docs)
    assert by_id(line_dedup.drop_displaced_lines(docs, index), "text")[2] == ("own",)
    index = line_dedup.remove_documents(index, spark.createDataFrame([(1,)], "doc_id bigint"))
    assert by_id(line_dedup.drop_displaced_lines(docs, index), "text")[2] == (rows[1][1],)


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(1).integers(1, 1 << 62, 20000).astype(np.uint64)
    held = CuckooFilter()
    for part in np.split(keys, 10):
        held.add(part)
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys).all()
    held.remove(keys[:10000])
    assert held.contains(keys[10000:]).all() and held.contains(keys[:10000]).mean() < 0.01


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels, items = spark.createDataFrame([], "doc_id bigint, quality int"), spark.createDataFrame([], "item_id string, text string")
    field = quality_classifier.learn_quality(docs, labels)
    profiles = language_id.language_profiles(docs.withColumn("lang", F.lit("en")))
    for result in (
        substring_dedup.remove_repeated_passages(docs), line_dedup.with_lines_deduplicated(docs), near_dedup.first_of_each_group(docs),
        decontamination.remove_contaminated(docs, items), mixing.mixed(docs), lm_scoring.score_documents(docs),
        quality_rules.judge(docs), quality_classifier.score_quality(docs, field), language_id.predict_language(docs, profiles),
    ):
        assert result.collect() == []
