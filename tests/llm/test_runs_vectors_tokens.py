"""Periodic runs, exact vector search and tokenizer alignment against brute force."""

import os
import random

import brute_force as brute
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linemill.llm import metric_search, periodic_runs, token_alignment


def rows_by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_runs_of_random_sequences():
    chance = random.Random(7)
    for _ in range(1500):
        n, kinds = chance.choice([11, 12, 13, 30, 70, 150]), chance.choice([1, 2, 3, 5])
        words = [chance.randrange(kinds) for _ in range(n)]
        for _ in range(chance.randrange(3)):  # repeat the end with some period, and perhaps break it
            start = chance.randrange(n)
            period = 1 + chance.randrange(max(1, (n - start) // 2))
            words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
            if chance.random() < 0.3:
                words[chance.randrange(n)] = 9
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words)).tolist()] == brute.runs(words), words


def test_runs_stay_inside_their_text(spark, odd_tables):
    loop = "one two three four " * 3
    # Made up for the test: loops at the borders of texts, nulls, repeated rows and a long text.
    rows = [(1, loop), (2, loop), (3, None), (4, ""), (5, "x " + loop + "y " + "ha " * 20000), (5, "a  b"), (6, "ab " * 11)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit("clash"))
    tables = spark.read.parquet(os.path.join(odd_tables, "documents.parquet")).filter("length(text) < 4000")
    found = periodic_runs.collapse_runs(made).filter("doc_id != 5")
    want = lambda t: (brute.runs(brute.WORD.findall(t or "")), brute.collapsed(brute.WORD.findall(t or "")))
    for got, docs in ((found, rows), (periodic_runs.collapse_runs(tables), tables.select("doc_id", "text").collect())):
        got = {d: ([tuple(r) for r in runs], text) for d, (runs, text) in rows_by_id(got, "runs", "text").items()}
        assert got == {d: want(t) for d, t in docs if d in got} and len(got) >= 5
    long = periodic_runs.collapse_runs(made).filter("n_words > 20000").first()
    assert [tuple(r) for r in long["runs"]] == [(1, 12, 4), (14, 20000, 1)] and long["text"] == "x one two three four y ha"


@pytest.mark.parametrize("smallest_tree", [metric_search.SMALLEST_TREE, 50])
def test_best_matches(spark, monkeypatch, smallest_tree):
    monkeypatch.setattr(metric_search, "SMALLEST_TREE", smallest_tree)
    monkeypatch.setattr(metric_search, "PAGE", 16)
    monkeypatch.setattr(metric_search, "QUERIES_PER_TASK", 40)
    chance = np.random.default_rng(5)
    centres = chance.integers(-40, 40, (8, 6))
    vectors = {i: [int(x) for x in centres[i % 8] + chance.integers(-5, 6, 6)] for i in range(900)}
    vectors |= {i: [3, 1, 4, 1, 5, 9] for i in range(900, 1300)}  # a third of all, alike
    vectors[1300], vectors[1301] = [7, 7], []
    odd = [(2000, None), (2001, [1, None]), (None, [1, 2]), (3, vectors[3])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, vector array<int>").withColumn("tree", F.lit("clash"))
    got = {tuple(r) for r in metric_search.best_matches(df, F.col("vec_id") % 10 == 0, k=7).collect()}
    assert got == brute.best_matches(vectors, [i for i in vectors if i % 10 == 0], 7)


def test_few_vectors(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [0, 1])], "vec_id int, vector array<bigint>")
    assert [tuple(r) for r in metric_search.best_matches(df, F.lit(True), k=3).orderBy("query_id").collect()] == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert metric_search.best_matches(df.limit(0), F.lit(True)).collect() == []


@pytest.fixture(scope="module")
def token_lists():
    """Each vocabulary's tokens of a space and a text, as told by the tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    letters = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]: b for b in range(128)}
    for b in range(128, 256):  # the second byte of a character, or the first one of another
        text = bytes([0xC2, b]).decode() if b < 0xC0 else (chr((b & 31) << 6) if 0xC2 <= b < 0xE0 else None)
        if text:
            letters[ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0][b < 0xC0]] = b
    for b, text in ((224, "\u0800"), *((224 + k, chr(k << 12)) for k in range(1, 13)), (237, "\ud000"), (238, "\ue000"), (239, "\uf000"), *((240 + k, chr(max(k << 18, 0x10000))) for k in range(5))):
        letters[ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0][0]] = b

    def of_first(text):
        found = first.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]

    def of_second(text):
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("\u2581", " ").encode()) for i, p in pieces]

    return of_first, of_second


@pytest.mark.parametrize("pairs_at_a_time", [token_alignment.PAIRS_AT_A_TIME, 500])
def test_token_alignment(spark, small_tables, monkeypatch, token_lists, pairs_at_a_time):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_A_TIME", pairs_at_a_time)
    monkeypatch.setattr(token_alignment, "_PAIRS_HELD", pairs_at_a_time)
    # Made up for the test: control strings, a character that one model reads as a space, copies and odd spacing.
    rows = [(-1, "<|endoftext|> </s> <s>"), (-2, "a \u2581b"), (-3, None), (-4, ""), (-5, "  two\n\n lines\t"), (-6, "語 É 🙂\u0000")]
    rows += [(-7, "two of a kind"), (-8, "two of a kind"), (-9, " ")]
    tables = spark.read.parquet(os.path.join(small_tables, "documents.parquet")).select("doc_id", "text").filter("length(text) < 2000").limit(60)
    docs = tables.unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    want = brute.token_alignment([tuple(r) for r in docs.collect()], *token_lists)
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert rows_by_id(token_alignment.align_documents(docs.withColumn("copies", F.lit("clash"))), *columns) == want
    assert want[-2][0] == 0 and want[-7] == want[-8]
    assert token_alignment.align_documents(docs.limit(0)).collect() == []
