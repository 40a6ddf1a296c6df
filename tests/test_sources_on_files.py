"""Readers on real files and folders; all rows are made up for the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from logtide.sources.events import parse_event_lines, read_event_files
from logtide.sources.landing import read_gzip_lines
from logtide.streaming.runner import LINE_SCHEMA, table_stream, text_stream


def test_only_whole_json_objects_give_events(spark):
    lines = ['{"timestamp":1}', ' {"timestamp":2.5} \r', '{"timestamp":3} junk', '{"timestamp":4} {"timestamp":5}']
    lines += ['{"timestamp":6},{"timestamp":7}', '{"timestamp":1e30}', "[1]", "7", "", '{"timestamp":"8"}', '{"timestamp":9', None]
    df = spark.createDataFrame([("f", x) for x in lines], "file_name string, value string")
    assert sorted(r.timestamp for r in parse_event_lines(df).collect()) == [1, 2]


def test_paths_with_spaces_read_as_they_are_listed(spark, tmp_path):
    folder = tmp_path / "my day+1"
    folder.mkdir()
    with gzip.open(folder / "a-1.gz", "wt") as f:
        f.write("one\ntwo\n")
    found = {r.source_file for r in read_gzip_lines(spark, str(tmp_path / "*")).collect()}
    assert {x.removeprefix("file:").replace("///", "/") for x in found} == {str(folder / "a-1.gz")}
    assert text_stream(spark, str(tmp_path)).columns == ["source_file", "line_no", "value"]


@pytest.mark.parametrize("as_folder", [True, False])
def test_a_table_is_streamed_whole_as_file_or_folder(spark, tmp_path, as_folder):
    rows = spark.createDataFrame([("f", i, "x") for i in range(20)], LINE_SCHEMA)
    path = str(tmp_path / ("access_lines.parquet" if as_folder else "parts"))
    rows.repartition(4 if as_folder else 1).write.parquet(path)
    if not as_folder:
        part = next(x for x in os.listdir(path) if x.endswith(".parquet"))
        os.link(os.path.join(path, part), tmp_path / "access_lines.parquet")
    stream = table_stream(spark, str(tmp_path), "access_lines", LINE_SCHEMA, max_files=1)
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    query = stream.writeStream.format("parquet").option("checkpointLocation", progress).trigger(availableNow=True).start(out)
    query.awaitTermination()
    assert spark.read.parquet(out).count() == 20


def test_event_files_are_pruned_by_their_stamp(spark, tmp_path):
    for name in ("a-99.gz", "a-98.gz", "b-201.gz", "b-202.gz", "plain.gz", "c-x.gz"):
        with gzip.open(tmp_path / name, "wt") as f:
            f.write('{"timestamp":150}\n')

    def read(start, end):
        return sorted(os.path.basename(r.file_name) for r in read_event_files(spark, str(tmp_path), start, end).collect())

    assert read(100, 200) == ["a-99.gz", "b-201.gz", "c-x.gz", "plain.gz"]
    assert read(None, 98) == ["a-98.gz", "a-99.gz", "c-x.gz", "plain.gz"]
    assert len(read(None, None)) == 6
