"""Readers and writers, and the shared scratch folder. The damaged files are made up for the tests."""

import csv
import gzip
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from ratingflow.errors import InputError
from ratingflow.sources import csv_files, exports, filesystem, scratch
from ratingflow.sources.csv_files import read_csv, read_csv_inferred, write_csv
from ratingflow.sources.json_lines import (
    read_json_lines,
    read_raw_lines,
    write_json_lines,
)
from tests.odd_rows import EDGE_CASE_IDS, EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows


def test_csv_preserves_text_and_distinguishes_empty_from_null(spark, table, tmp_path):
    df = table(
        "text string, n int",
        *(
            (text, n)
            for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_IDS, "text", None])
        ),
    )
    write_csv(df.coalesce(1), str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_IDS,
            "text",
            "",
        ]


def test_read_csv_matches_columns_by_header_and_numbers_rows_in_order(
    spark, tmp_path, caplog
):
    (tmp_path / "a [1].csv").write_bytes(
        "\N{BYTE ORDER MARK}x,y\r\n1,2\r\n3,4\r\n".encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"note,y,x\nhello,6,5\n"))
    (tmp_path / "ignored.txt").write_text("not,csv\n")
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("x int, y int"), order_column="n"
    )
    assert collect_sorted_rows(df, "n", "x", "y", "note") == [
        (1, 1, 2, None),
        (2, 3, 4, None),
        (3, 5, 6, "hello"),
    ]
    assert "note" in caplog.text


@pytest.mark.parametrize(
    ("last_text", "is_split"), [('"a ""quote"""', True), ('"two\nlines"', False)]
)
def test_large_csv_is_split_unless_multiline(
    spark, configure, tmp_path, last_text, is_split
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            csv_files.MULTILINE_SETTING: str(not is_split),
        }
    )
    (tmp_path / "a.csv").write_text(
        "n,text\n"
        + "".join(f'{n},"a,b"\n' for n in range(1, 100))
        + f"100,{last_text}\n"
    )
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("n int"), order_column="row_no"
    )
    assert collect_sorted_rows(df, "row_no", "n") == [(n, n) for n in range(1, 101)]
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_read_csv_rejects_missing_or_malformed_input(spark, tmp_path):
    schema = StructType.fromDDL("x int, y int")
    with pytest.raises(InputError, match="no CSV file"):
        read_csv(spark, f"{tmp_path}/absent", schema)
    (tmp_path / "a.csv").write_text("x\n1\n")
    with pytest.raises(InputError, match="lacks the column.* y"):
        read_csv(spark, str(tmp_path), schema)
    (tmp_path / "a.csv").write_text("x,y\n1,many\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_schema_inference_skips_declared_string_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,n,x,at\n007,1,1.5,2020-01-02 03:04:05.000006\n")
    other_values = 1, 1.5, datetime(2020, 1, 2, 3, 4, 5, 6)
    inferred_df = read_csv_inferred(spark, str(tmp_path))
    assert (
        collect_sorted_rows(inferred_df) == [(7, *other_values)]
        and dict(inferred_df.dtypes)["at"] == "timestamp_ntz"
    )
    assert collect_sorted_rows(read_csv_inferred(spark, str(tmp_path), ["id"])) == [
        ("007", *other_values)
    ]


def test_type_mismatch_is_allowed_only_for_all_null_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,gap\n1,\n")
    inferred_df = read_csv_inferred(spark, str(tmp_path))
    validated_df = csv_files.check_inferred_types(
        inferred_df, StructType.fromDDL("n int, gap double")
    )
    assert validated_df.dtypes == [("n", "int"), ("gap", "double")]
    with pytest.raises(InputError, match="n reads as int"):
        csv_files.check_inferred_types(inferred_df, StructType.fromDDL("n double"))


def test_wrapped_lines_preserve_line_numbers_file_names_and_content(
    spark, table, tmp_path
):
    lines_df = table(
        "line_no bigint, file_name string, line string",
        (7, "a", "\N{BYTE ORDER MARK}{}"),
        (9, "b", "x\ny"),
    )
    write_json_lines(lines_df, str(tmp_path))
    assert collect_sorted_rows(
        read_raw_lines(spark, str(tmp_path), wrapped=True)
    ) == collect_sorted_rows(lines_df)


def test_read_json_lines_skips_blank_lines_and_extra_fields(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"x": 1, "other": [{}]}\n\n {"x": null} \n')
    assert collect_sorted_rows(
        read_json_lines(spark, str(tmp_path), StructType.fromDDL("x int"))
    ) == [(None,), (1,)]


@pytest.mark.parametrize(
    "line",
    [
        '{"x": 1}{"x": 2}',
        '{"x": 1},{"x": 2}',
        '{"x": 1}]',
        '{"x": 1',
        "{'x': 1}",
        "null",
        '[{"x": 1}]',
        '{"x": "a"}',
    ],
)
def test_malformed_json_line_fails_job(spark, tmp_path, line):
    (tmp_path / "a.json").write_text(f'{{"x": 0}}\n{line}\n')
    with pytest.raises(Exception, match="MALFORMED|not one JSON object"):
        read_json_lines(spark, str(tmp_path), StructType.fromDDL("x int")).filter(
            "x = 0"
        ).count()


def test_lines_are_numbered_across_files_and_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [f"line {i}" if i % 7 else "" for i in range(600)]
    (tmp_path / "b.json").write_text("\n".join(lines[100:]) + "\n")
    (tmp_path / "a.json").write_text("\n".join(lines[:100]) + "\n")
    assert collect_sorted_rows(
        read_raw_lines(spark, str(tmp_path)), "line_no", "line"
    ) == list(enumerate(lines, start=1))


def test_line_numbers_are_stable_after_executor_loss_between_passes(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.openCostInBytes": "10",
            "spark.sql.leafNodeDefaultParallelism": "8",
        }
    )
    (tmp_path / "a.json").write_text("".join(f"{n}\n" for n in range(1, 601)))
    numbered_df = read_raw_lines(spark, str(tmp_path))
    configure({"spark.sql.leafNodeDefaultParallelism": "5"})
    assert collect_sorted_rows(numbered_df, "line_no", "line") == [
        (n, str(n)) for n in range(1, 601)
    ]


def test_line_numbering_fails_when_file_splits_change(spark, configure, tmp_path):
    (tmp_path / "a.json").write_text("".join(f"{n}\n" for n in range(1, 601)))
    numbered_df = read_raw_lines(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    with pytest.raises(Exception, match="since its rows were counted"):
        numbered_df.collect()


def test_write_embeddings_rejects_missing_columns(table, tmp_path):
    with pytest.raises(InputError, match="date"):
        exports.write_embeddings(
            table("review_id string, embedding array<float>"), str(tmp_path)
        )


def test_vocabulary_is_written_as_single_json_object(table, tmp_path):
    exports.write_vocabulary(
        table("idx int, category string", (1, "Pizza"), (0, "")), str(tmp_path)
    )
    assert json.loads(
        "".join(file.read_text() for file in tmp_path.glob("*.json"))
    ) == {
        "category_to_idx": {"": 0, "Pizza": 1},
        "n_categories": 2,
        "category_columns": ["category_0", "category_1"],
    }


def test_scratch_scope_uses_shared_folder_and_cleans_up_only_its_own_tables(spark):
    (unscoped_file,) = scratch.materialize(
        spark.range(1, numPartitions=1), "outside"
    ).inputFiles()
    with scratch.scratch_scope(spark):
        (scoped_file,) = scratch.materialize(
            spark.range(1, numPartitions=1), "inside"
        ).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in scoped_file
    assert filesystem.exists(spark, unscoped_file) and not filesystem.exists(
        spark, scoped_file
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master: str):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    local_session = make_fake_session("local[2]")
    shared_dir = scratch.get_shared_folder(local_session)
    assert (
        Path(shared_dir).is_dir()
        and scratch.get_shared_folder(local_session) == shared_dir
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn"))
