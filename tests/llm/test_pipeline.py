"""The corpus pipeline, stage by stage and as a whole, on texts made up for the tests."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SHARED_LINE = "This line stands at the foot of every page."
ITEM = "which of these twelve birds sleeps through the winter in a hollow tree"


def prose(seed, words=120):
    return " ".join(f"word{(seed * 7919 + k * k * 31 + k) % 5000}" for k in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    good = {d: f"{prose(d)}\n{prose(d + 500)}\n{SHARED_LINE}" for d in range(1, 41)}
    bad = {d: "\n".join("$$ ## click %% && !!" for _ in range(20)) + f" {d}" for d in range(101, 141)}
    texts = good | bad | {50: good[3].replace("word", "word", 1) + " again", 51: f"{prose(51)} {ITEM} {prose(52)}", 52: None}
    rows = [(d, t, "en", "ab"[d % 2], len(t or "")) for d, t in texts.items()]
    documents = spark.createDataFrame(rows, COLUMNS).withColumns({"taken_id": F.lit("clash"), "mix_slot": F.lit("clash")})
    documents.withColumn("a.b", F.lit("dotted")).write.parquet(f"{path}/documents.parquet")
    labels = [(d, int(d in good)) for d in [*good, *bad]]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("i1", ITEM)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return {r[0] for r in df.select("doc_id").collect()}


def test_stages_keep_change_and_drop(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, documents, folder)
    assert set(range(1, 41)) <= ids(good) and not ids(good) & set(range(101, 141)) and good.columns == documents.columns
    lines = corpus_pipeline.drop_repeated_lines(spark, documents.filter("doc_id < 100"), folder)
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in lines.collect()}
    assert SHARED_LINE in texts[1][0] and all(SHARED_LINE not in texts[d][0] for d in range(2, 41))
    assert texts[2] == (f"{prose(2)}\n{prose(502)}", len(prose(2)) + len(prose(502)) + 1)
    copies = corpus_pipeline.drop_near_copies(spark, documents.filter("doc_id < 100"), folder)
    assert ids(copies) == {*range(1, 41), 51, 52}
    assert ids(corpus_pipeline.drop_benchmark_copies(spark, documents.filter("doc_id < 100"), folder)) == {*range(1, 41), 50, 52}
    mix = corpus_pipeline.mix_sources(spark, documents.filter("doc_id <= 40"), folder)
    assert mix.columns.count("mix_slot") == 1 and dict(mix.dtypes)["mix_slot"] == "bigint" and ids(mix) <= set(range(1, 41))


def test_a_failed_run_goes_on_after_its_last_finished_stage(spark, folder, scratch, monkeypatch):
    ran, stages = [], corpus_pipeline.STAGES

    def watched(name, stage, broken):
        def run(*given):
            ran.append(name)
            if broken:
                raise RuntimeError("made to fail")
            return stage(*given)

        return name, run

    work = os.path.join(scratch, "work")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, n == "near copies") for n, s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, work)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, False) for n, s in stages])
    result = corpus_pipeline.run(spark, folder, work)
    assert ran == ["quality", "lines", "near copies", "near copies", "benchmark", "mix"]
    # Text 50 has lost the line it shared with text 3, and what is left of it is no near copy.
    assert ids(result) and ids(result) <= {*range(1, 41), 50}
