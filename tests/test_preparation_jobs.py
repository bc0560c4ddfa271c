"""End-to-end tests for the data preparation jobs and their CLI commands."""

import csv
import json

import pytest

from ratingflow.cli import main
from ratingflow.commands import COMMANDS
from ratingflow.errors import InputError
from ratingflow.plans import preparation
from tests.support import collect_sorted_rows


def write_json_lines(path, records) -> None:
    path.write_text("".join(json.dumps(record) + "\n" for record in records))


def read_csv_folder(folder) -> list[dict]:
    return [
        row
        for file in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.fixture
def raw(tmp_path):
    """Write raw input in which five users each rate five restaurants, then a new one, plus rows to filter out."""
    raw_dir = tmp_path / "raw"
    exports = {
        "user": 'user_id,features\nu0,"0,1"\nu0,"1,0"\n',
        "item": 'features,business_id\n"2,3",b0\n',
    }
    for name, text in exports.items():
        (raw_dir / f"{name}_vectors").mkdir(parents=True)
        (raw_dir / f"{name}_vectors/export.csv").write_text(text)
    categories = {
        f"b{i}": "Restaurants, Pizza" if i % 2 else "Food" for i in range(5)
    } | {"new": "Food", "shop": "Shoes"}
    businesses = [
        {"business_id": name, "city": "Here", "categories": labels}
        for name, labels in categories.items()
    ]
    write_json_lines(raw_dir / "businesses.json", businesses)
    interactions = [
        (f"u{u}", f"b{(u + day) % 5}", day) for u in range(5) for day in range(5)
    ]
    interactions += [
        (f"u{u}", name, 8) for u in range(5) for name in ("new", "shop")
    ] + [("once", "b0", 1)]
    reviews = [
        {
            "review_id": f"r{i}",
            "user_id": user,
            "business_id": name,
            "stars": 4,
            "date": f"2020-01-1{day} 12:00:00",
        }
        for i, (user, name, day) in enumerate(interactions)
    ]
    write_json_lines(raw_dir / "reviews.json", reviews * 2)
    return raw_dir


def test_rating_splits_overwrite_partial_output(spark, raw, tmp_path, capsys):
    stale_file = tmp_path / "out/ratings/split=training/leftover.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("review_id\nstale\n")
    assert (
        main(
            [
                "prepare-rating-splits",
                str(raw),
                f"{tmp_path}/out",
                "--min-category-count",
                "2",
            ],
            spark,
        )
        == 0
    )

    split_sizes = {"training_rows": 15, "validation_rows": 5, "production_rows": 5}
    expected_report = {
        "rows_after_pruning": [30, 30],
        "converged": True,
        "rows": 25,
        **split_sizes,
        "categories": 2,
    }
    assert json.loads(capsys.readouterr().out) == expected_report
    training_rows = read_csv_folder(stale_file.parent)
    assert len(training_rows) == 15
    flags = {
        row["business_id"]: (row["city"], row["category_0"], row["category_1"])
        for row in training_rows
    }
    assert (flags["b0"], flags["b1"]) == (("Here", "1", "0"), ("Here", "0", "1"))


def test_rating_splits_omit_flag_columns_without_frequent_categories(
    spark, raw, tmp_path
):
    assert (
        preparation.prepare_rating_splits(spark, str(raw), f"{tmp_path}/out").report[
            "categories"
        ]
        == 0
    )
    columns = list(read_csv_folder(tmp_path / "out/ratings/split=validation")[0])
    assert columns == ["review_id", "user_id", "business_id", "stars", "date", "city"]


def test_command_fails_on_malformed_json(spark, raw, tmp_path):
    # Synthetic truncated JSON record.
    (raw / "reviews.json").write_text('{"review_id": "r1", "user\n')
    assert main(["prepare-rating-splits", str(raw), f"{tmp_path}/out"], spark) == 1
    assert not (tmp_path / "out").exists()


def test_enriched_splits_are_published_only_when_complete(spark, raw, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/out/enriched/split=train")
    with pytest.raises(InputError):
        preparation.read_enriched_splits(spark, f"{tmp_path}/out")

    result = preparation.prepare_enriched_splits(spark, str(raw), f"{tmp_path}/out")
    split_sizes = {"train_rows": 20, "validation_rows": 5, "production_rows": 5}
    assert result.report == {"users": 6, "active_users": 5, "rows": 30, **split_sizes}
    vectors = collect_sorted_rows(
        result.rows,
        "user_id",
        "business_id",
        "user_latent_vector",
        "item_latent_vector",
    )
    assert len(vectors) == 30 and (vectors[0], vectors[-1]) == (
        ("u0", "b0", "1,0", "2,3"),
        ("u4", "new", None, None),
    )


def test_resplit_unions_files_with_different_schemas(spark, tmp_path, caplog):
    ratings = [(f"u{u}", f"b{b}") for u in range(6) for b in range(5)]
    (tmp_path / "a.csv").write_text(
        "user_id,business_id,stars,note\n"
        + "".join(f"{u},{b},5,x\n" for u, b in ratings)
    )
    (tmp_path / "b.csv").write_text(
        "stars,business_id,user_id\n5.0,b0,u0\n1,b0,lonely\n3,b0,\n"
    )
    result = preparation.resplit_rating_files(
        spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], f"{tmp_path}/out"
    )

    assert "note" in caplog.text and result.error is None
    counts = [
        result.report[name]
        for name in ("merged", "deduplicated", "rows_after_pruning", "train_rows")
    ]
    assert counts == [33, 31, [30, 30], 18]
    assert result.report["rows"] == result.rows.filter("kept").count()
    assert [
        row["note"] for row in read_csv_folder(tmp_path / "out/ratings/split=train")
    ] == ["x"] * 18


def test_resplit_fails_when_pruning_removes_all_rows(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("user_id,business_id,stars\nu,b,5\n")
    assert (
        main(["resplit-rating-files", f"{tmp_path}/a.csv", f"{tmp_path}/out"], spark)
        == 1
    )
    assert "pruning left no ratings" in caplog.text and not (tmp_path / "out").exists()


def test_profiles_file_with_hundreds_of_flag_columns(spark, tmp_path, capsys):
    header = ",".join(["city", "stars", *(f"category_{i}" for i in range(300))])
    lines = [
        ",".join(map(str, ["Here", 1 + n % 2, *((n + i) % 2 for i in range(300))]))
        for n in range(40)
    ]
    (tmp_path / "wide.csv").write_text("\n".join([header, *lines]))
    assert main(["profile-file", f"{tmp_path}/wide.csv", str(tmp_path)], spark) == 0
    assert json.loads(capsys.readouterr().out) == {
        "rows": 40,
        "columns": 302,
        "numeric": 301,
    }
    stars_corr_df = spark.read.parquet(f"{tmp_path}/correlations").filter(
        "column_a = 'stars'"
    )
    assert collect_sorted_rows(stars_corr_df, "column_b", "r")[:2] == [
        ("category_0", 1.0),
        ("category_1", -1.0),
    ]
    assert spark.read.parquet(f"{tmp_path}/histograms").count() == 3010

    assert (
        main(["data-quality-report", f"{tmp_path}/wide.csv", str(tmp_path)], spark) == 0
    )
    report = {
        row[:2]: row.value
        for row in spark.read.parquet(f"{tmp_path}/quality_report").collect()
    }
    assert (report["overview", "duplicates"], report["best_cities", "Here"]) == (
        38,
        1.5,
    )


def test_cli_writes_query_output(spark, sample_dir, tmp_path):
    assert (
        main(
            ["query", "rating-distribution", sample_dir, "--output", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 5
    assert main(["query", "no-such-query", sample_dir], spark) == 1


@pytest.mark.parametrize(
    "command",
    [[], *([command.__name__.replace("_", "-")] for command in COMMANDS)],
    ids=str,
)
def test_every_command_has_help(command):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
