"""Whole-file scans, SequenceFile packing and file lines on invented files.

The file names and contents below are made up for the tests; some bytes are
deliberately not valid UTF-8.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from linemill.operators import smallfiles
from linemill.sources.files import file_digests, read_sequence_file, scan_whole_files, write_sequence_file

FILES = {
    "inbox/a/empty.txt": b"",
    "inbox/a/crlf.txt": b"one\r\ntwo\r\n",
    "inbox/b/no final newline": b"alpha beta\ngamma",
    "inbox/b/Café notes.TXT": b"\xef\xbb\xbfbom line\n",
    "inbox/c/latin1.txt": b"caf\xe9\rlone cr\r",
    "inbox/c/copy.txt": b"one\r\ntwo\r\n",
}


def _files_df(spark):
    return spark.createDataFrame([(p, bytearray(b)) for p, b in FILES.items()], "path string, content binary")


def _expected_digests():
    return sorted((p, len(b), hashlib.sha256(b).hexdigest()) for p, b in FILES.items())


def test_whole_file_scan_keeps_empty_files_and_names(spark, scratch):
    for p, b in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, p)), exist_ok=True)
        with open(os.path.join(scratch, p), "wb") as fh:
            fh.write(b)
    got = sorted(tuple(r) for r in file_digests(scan_whole_files(spark, scratch)).collect())
    assert got == _expected_digests()


def test_whole_file_scan_keeps_no_list_of_files(spark, scratch):
    names = ["top", "a/b/c/deep", "a/x=1/part", "a/_kept=1", "a/_hidden/file", "a/.hidden", "50%25 off"]
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(scratch, "my files", name)), exist_ok=True)
        with open(os.path.join(scratch, "my files", name), "w") as fh:
            fh.write(name)
    os.makedirs(os.path.join(scratch, "my files", "no files"))
    files = scan_whole_files(spark, os.path.join(scratch, "my files"))
    assert files.inputFiles() == []
    visible = sorted(n for n in names if "hidden" not in n)
    assert sorted((r.path, bytes(r.content).decode()) for r in files.collect()) == [(n, n) for n in visible]
    some = scan_whole_files(spark, os.path.join(scratch, "my files", "a", "*"))
    assert {bytes(r.content).decode() for r in some.collect()} >= {"a/b/c/deep", "a/x=1/part"}


def test_sequence_file_round_trip_in_path_order(spark, scratch):
    out = os.path.join(scratch, "pack")
    write_sequence_file(_files_df(spark), out, num_files=3)
    back = read_sequence_file(spark, out).orderBy("position").collect()
    assert [r["path"] for r in back] == sorted(FILES)
    assert [r["position"] for r in back] == list(range(1, len(FILES) + 1))
    assert all(bytes(r["content"]) == FILES[r["path"]] for r in back)


def test_sequence_file_refuses_existing_output(spark, scratch):
    out = os.path.join(scratch, "pack")
    write_sequence_file(_files_df(spark), out)
    try:
        write_sequence_file(_files_df(spark), out)
    except Exception as exc:
        assert "already exists" in str(exc)
    else:
        raise AssertionError("an existing output was overwritten")


def test_incremental_pack_adds_only_new_files(spark, scratch):
    pack = os.path.join(scratch, "pack")
    files = _files_df(spark)
    first = files.filter(F.col("path").startswith("inbox/a"))
    assert smallfiles.add_to_pack(spark, first, pack) == 2
    assert smallfiles.add_to_pack(spark, files, pack) == 4
    assert smallfiles.add_to_pack(spark, files, pack) == 0
    got = sorted(tuple(r) for r in file_digests(smallfiles.read_pack(spark, pack)).collect())
    assert got == _expected_digests()
    assert sorted(os.listdir(pack)) == ["_index", "part-00000", "part-00001"]


def _python_lines(raw: bytes) -> list[str]:
    text = raw.decode("utf-8", "replace")
    if text == "":
        return []
    parts = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    return parts[:-1] if parts[-1] == "" else parts


def test_a_path_repeated_in_a_load_is_packed_once(spark, scratch):
    files = _files_df(spark)
    changed = spark.createDataFrame([("inbox/a/crlf.txt", bytearray(b"other"))], "path string, content binary")
    load = files.unionByName(files).unionByName(changed)
    assert smallfiles.add_to_pack(spark, load, f"{scratch}/pack", num_files=3) == len(FILES)
    smallfiles.pack_files(load, f"{scratch}/single")
    least = min(FILES["inbox/a/crlf.txt"], b"other", key=lambda content: hashlib.sha256(content).digest())
    expected = {**FILES, "inbox/a/crlf.txt": least}
    index = spark.read.parquet(f"{scratch}/pack/_index/part-00000")
    assert {r.path: r.sha256 for r in index.collect()} == {p: hashlib.sha256(b).hexdigest() for p, b in expected.items()}
    for packed in (smallfiles.read_pack(spark, f"{scratch}/pack"), read_sequence_file(spark, f"{scratch}/single")):
        assert [(r.path, bytes(r.content)) for r in packed.orderBy("position").collect()] == sorted(expected.items())


def test_parts_follow_the_bytes_packed():
    assert [smallfiles.part_count(size, 100) for size in (0, 100, 101, 1000)] == [1, 1, 2, 10]


def test_a_gigabyte_is_packed_by_several_tasks():
    assert smallfiles.part_count(10**9) == 8


def test_file_lines_match_python_decoding(spark):
    got = {}
    for r in smallfiles.file_lines(_files_df(spark)).collect():
        got.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    for path, raw in FILES.items():
        want = list(enumerate(_python_lines(raw)))
        assert sorted(got.get(path, [])) == want, path


def test_file_lines_on_table_match_python(spark, small_tables):
    files = spark.read.parquet(f"{small_tables}/small_files.parquet")
    got = sorted((r["path"], r["line_no"], r["line"]) for r in smallfiles.file_lines(files).collect())
    want = sorted(
        (r["path"], i, line) for r in files.collect() for i, line in enumerate(_python_lines(bytes(r["content"])))
    )
    assert got == want


def test_small_file_word_count_matches_python(spark, small_tables):
    from collections import Counter

    from linemill.plans import file_jobs

    files = spark.read.parquet(f"{small_tables}/small_files.parquet").collect()
    want = Counter()
    for r in files:
        for line in _python_lines(bytes(r["content"])):
            stripped = line.rstrip(" ")
            tokens = [""] if line == "" else ([] if stripped == "" else stripped.split(" "))
            want.update(tokens)
    got = {r["word"]: r["count"] for r in file_jobs.small_file_word_count(spark, small_tables).collect()}
    assert got == dict(want)


def test_merged_packs_keep_the_first_record_of_a_path(spark, scratch):
    packs = [os.path.join(scratch, name) for name in ("one", "two")]
    rows = [[("b", b"early"), ("d", b"")], [("b", b"a late one"), ("a", b"x"), ("c", b"early"), ("d", b"late")]]
    for pack, files in zip(packs, rows):
        smallfiles.pack_files(spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary"), pack)
    merged = os.path.join(scratch, "merged")
    smallfiles.merge_packs(spark, packs, merged)
    got = [(r["position"], r["path"], bytes(r["content"])) for r in read_sequence_file(spark, merged).orderBy("position").collect()]
    assert got == [(1, "a", b"x"), (2, "b", b"early"), (3, "c", b"early"), (4, "d", b"")]
    assert read_sequence_file(spark, packs[1]).count() == 4
