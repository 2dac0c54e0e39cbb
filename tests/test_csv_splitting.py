"""Tests for splitting a large CSV file across tasks. All text is synthetic and targets edge cases."""

import bz2
import csv
import gzip
import io
import itertools
from datetime import date
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, physical_plan, settings
from wardbook.sources import csv_tasks
from wardbook.sources.csv_files import read_csv, read_external_csv, write_csv
from wardbook.sources.schemas import columns

ROW_SCHEMA = "first number:int last"


def split_size_conf(max_bytes):
    return {"spark.sql.files.maxPartitionBytes": str(max_bytes)}


def quoted(text):
    return '"' + text.replace('"', '""') + '"'


CELLS = st.text('a,"\n\r', max_size=6).map(quoted) | st.sampled_from(
    ["", "a", '5" nail', 'a""']
)
RECORDS = st.lists(CELLS, min_size=1, max_size=3).map(
    lambda cells: ",".join(cells) + "\n"
)


@given(
    st.lists(RECORDS.map(str.encode), max_size=8), st.integers(1, 30), st.integers(1, 9)
)
def test_each_record_is_read_exactly_once_for_any_split_size(
    records, split_bytes, chunk_bytes
):
    content = b"".join(records)
    file = io.BytesIO(content)
    in_quotes = False
    actual = []
    with mock.patch.object(csv_tasks, "CHUNK_BYTES", chunk_bytes):
        for start in range(0, len(content), split_bytes):
            for batch in csv_tasks.records(file, start, start + split_bytes, in_quotes):
                actual += batch.to_pylist()
            in_quotes = csv_tasks.compute_quote_transition(
                file, start, start + split_bytes
            )[in_quotes]
    assert actual == records


def test_unterminated_quote_raises():
    with pytest.raises(ValueError, match="inside a quoted cell"):
        list(csv_tasks.records(io.BytesIO(b'a,b\n1,"open\n2,x\n'), 0, 6, False))


def test_large_file_is_read_in_parallel_and_round_trips(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\x85",
        "\N{BOM}",
        "é",
        "",
    ]
    texts = sorted(
        {"".join(chars) for chars in itertools.product(special_chars, repeat=3)}
    )
    texts += [None, "null", "looks,1,like records\n" * 600]
    source_df = create_df(
        spark, ROW_SCHEMA, [(text, number, text) for number, text in enumerate(texts)]
    )
    path = str(tmp_path / "a b%é")
    write_csv(source_df.coalesce(1), path)
    with settings(spark, split_size_conf(4000)):
        split_df = read_csv(spark, path, columns(ROW_SCHEMA)).withColumn(
            "task", F.spark_partition_id()
        )
        actual = split_df.collect()
    assert (
        sorted((row[:3] for row in actual), key=lambda row: row[1])
        == source_df.collect()
    )
    assert len({row.task for row in actual}) > 5


def test_large_small_and_compressed_external_files_are_read_consistently(
    spark, tmp_path
):
    rows = [(f"line one\nline {number}", number, '5" nail') for number in range(100)]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([("first", "number", "last"), *rows, ()])
    content = (buffer.getvalue() + 'unquoted 5" nail,100,no line end').encode(
        "utf-8-sig"
    )
    content = content.replace(b"one\nline 5", b"one\r\nline 5")
    (tmp_path / "large.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content, compresslevel=0))
    (tmp_path / "small.csv").write_bytes(b"first,number,last\r\n,7,\r\n")

    unsplit_df = read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA))
    assert "MapInArrow" not in physical_plan(unsplit_df)
    expected = dict.fromkeys([*rows, ('unquoted 5" nail', 100, "no line end")], 2)
    assert to_multiset(unsplit_df) == expected | {(None, 7, None): 1}
    with settings(spark, split_size_conf(700)):
        split_df = read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA))
        assert "MapInArrow" in physical_plan(split_df) and to_multiset(
            split_df
        ) == to_multiset(unsplit_df)


@pytest.mark.parametrize(
    ("opening", "error"),
    [
        ("last,number,first\n", "does not conform"),
        ("first,number,last\na,x,b\n", "MALFORMED"),
    ],
)
def test_large_file_with_header_mismatch_or_malformed_value_raises(
    spark, tmp_path, opening, error
):
    (tmp_path / "large.csv").write_text(opening + "a,1,b\n" * 50)
    with settings(spark, split_size_conf(200)), pytest.raises(Exception, match=error):
        read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA)).collect()


def test_partition_values_are_preserved_for_large_and_small_files(spark, tmp_path):
    schema = "ward number:int day:date"
    large_partitions = [
        ("007", date(2021, 2, 3), 200),
        ("1.50", None, 200),
        (None, date(2022, 1, 1), 200),
    ]
    rows = [
        (ward, n, day)
        for ward, day, count in [*large_partitions, ("8", None, 2)]
        for n in range(count)
    ]
    source_df = create_df(spark, schema, rows)
    path = str(tmp_path / "table")
    write_csv(source_df.coalesce(1), path, partition_by=["ward", "day"])
    with settings(spark, split_size_conf(400)):
        split_df = read_csv(spark, path, columns(schema))
        assert "MapInArrow" in physical_plan(split_df) and to_multiset(
            split_df[source_df.columns]
        ) == to_multiset(source_df)


def test_non_partition_subdirectory_is_ignored_regardless_of_file_size(spark, tmp_path):
    (tmp_path / "backup").mkdir()
    for name in ("table.csv", "backup/table.csv"):
        (tmp_path / name).write_text("first,number,last\n" + "a,1,b\n" * 50)
    unsplit_df = read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA))
    with settings(spark, split_size_conf(200)):
        split_df = read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA))
        assert to_multiset(split_df) == to_multiset(unsplit_df) == {("a", 1, "b"): 50}


def test_bare_carriage_return_line_endings_are_supported(spark, tmp_path):
    content = "first,number,last\r" + "".join(
        f'"one\rtwo",{n},"a\nb"\r' for n in range(40)
    )
    (tmp_path / "plain.csv").write_bytes(content.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(content.encode(), compresslevel=0)
    )
    unsplit_df = read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA))
    with settings(spark, split_size_conf(300)):
        split_df = read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA))
        assert (
            to_multiset(split_df)
            == to_multiset(unsplit_df)
            == {("one\ntwo", n, "a\nb"): 2 for n in range(40)}
        )


@pytest.mark.parametrize(
    ("ending", "compress"), [("gz", gzip.compress), ("bz2", bz2.compress)]
)
def test_large_compressed_file_is_parsed_in_parallel(spark, tmp_path, ending, compress):
    rows = [
        (" ".join(map(str, range(n, n + 400))), n, 'a "b",\nc') for n in range(3000)
    ]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([("first", "number", "last"), *rows])
    content = buffer.getvalue().encode()
    # Concatenate two streams in one file, as parallel compressors do.
    compressed = compress(content[:5000]) + compress(content[5000:])
    (tmp_path / f"large.csv.{ending}").write_bytes(compressed)
    with settings(spark, split_size_conf(len(compressed) - 1)):
        split_df = read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA))
        actual = split_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row[:3] for row in actual), key=lambda row: row[1]) == rows
    assert len({row.task for row in actual}) > 1


def test_truncated_large_compressed_file_raises(spark, tmp_path):
    compressed = gzip.compress(
        b"first,number,last\n" + b"a,1,b\n" * 50, compresslevel=0
    )
    (tmp_path / "large.csv.gz").write_bytes(compressed[:-14])
    with settings(spark, split_size_conf(200)), pytest.raises(
        Exception, match="ended before"
    ):
        read_external_csv(spark, str(tmp_path), columns(ROW_SCHEMA)).collect()
