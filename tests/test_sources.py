"""Test reading CSV files and codebooks, and publishing tables."""

import csv
import gzip
import io
import json
import logging
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallario.errors import CorruptTableError, MissingColumnsError
from tallario.plans import rosters
from tallario.sources import csv_files, csv_records
from tallario.sources.csv_tables import (
    COPY_FORMATS,
    GZIP,
    PLAIN,
    PublishedTable,
    read_csv,
)
from tallario.workspace import literal_table
from tests.support import assert_same_rows, collect_sorted_rows


def make_files_df(spark, **contents):
    rows = [(name, "PS_VL", text) for name, text in contents.items()]
    return literal_table(
        spark, rows, "file_path string, roster string, csv_text string"
    )


def random_edge_case_text(rng, max_tokens=6):
    """Generate random text from characters that CSV parsers often mishandle."""
    tokens = [
        "a",
        "0",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "'",
        "é",
        "e\u0301",
        "\t",
        "😀",
    ]
    return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))


def test_scan_cells_matches_stdlib_csv_on_edge_cases(spark):
    rng, contents, expected = random.Random(5), {}, []
    for i in range(60):
        name, buffer = f"file{i}", io.StringIO()
        records = [
            [random_edge_case_text(rng) for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(0, 6))
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_end = rng.choice(["\n", "\r\n", "\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
            [[" A", "B ", "A"], *records]
        )
        contents[name] = rng.choice(["", "\ufeff", "\ufeff\r\n"]) + buffer.getvalue()
        for row_no, record in enumerate(records, 1):
            for column_no, (header, cell) in enumerate(
                zip("ABA", [*record, "", ""]), 1
            ):
                expected.append((name, row_no, column_no, header, cell or None))
    assert collect_sorted_rows(
        csv_files.scan_cells(make_files_df(spark, **contents).drop("roster"))
    ) == sorted(expected)


def test_parse_records_preserves_long_cells_and_row_numbers_across_chunks(spark):
    long_cell = 'say ""hi"", ' * 20_000
    text = "N\n" + "\n".join(map(str, range(1, 24))) + f'\n"{long_cell}"'
    actual = collect_sorted_rows(
        csv_files.parse_records(
            make_files_df(spark, big=text, empty="", header="N\n"), 5
        ),
        "row_no",
        "cells",
    )
    assert actual == [
        *((row_no, [str(row_no)]) for row_no in range(1, 24)),
        (24, [long_cell.replace('""', '"')]),
    ]


def test_read_folder_loads_plain_and_gzip_csv_files_recursively(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "one.csv").write_bytes("\ufeffA,B\r\n01,ñ\r\n".encode())
    (tmp_path / "deeper" / "two.csv.gz").write_bytes(gzip.compress(b"B,A\nx,02"))
    (tmp_path / "notes.txt").write_text("A\nnot a table")
    records_df = csv_files.scan_columns(
        csv_files.read_folder(spark, str(tmp_path)), ["A", "B"]
    )
    assert collect_sorted_rows(records_df, "A", "B") == [("01", "ñ"), ("02", "x")]


def test_missing_column_is_null_or_raises_in_strict_mode(spark):
    files_df = make_files_df(spark, whole="B,A,A\n1,2,3", partial="A\n4")
    actual = collect_sorted_rows(
        csv_files.scan_columns(files_df, ["A", "B"]), "A", "B", "missing_columns"
    )
    assert actual == [("2", "1", None), ("4", None, "B")]
    with pytest.raises(MissingColumnsError, match="partial lacks required columns: B"):
        csv_files.scan_columns(files_df, ["A", "B"], strict=True)


def test_roster_schema_is_inferred_across_all_files(spark, tmp_path):
    header = "HHID,WHOLE,MIXED,HUGE,TEXT,EMPTY\n"
    files_df = make_files_df(
        spark,
        a=header + " 007,0042,1,9223372036854775808,1, ",
        b=header + "8,-3,.5,1, x ,NA",
    )
    rosters.publish_typed_rosters(files_df, str(tmp_path))
    typed_df = spark.read.parquet(f"{tmp_path}/ps_vl.parquet").select(
        header.strip().split(",")
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert collect_sorted_rows(typed_df) == [
        ("007", 42, 1.0, 2.0**63, "1", None),
        ("8", -3, 0.5, 1.0, "x", None),
    ]


def test_conflicting_and_empty_headers_get_unique_column_names(spark, tmp_path):
    rosters.publish_typed_rosters(
        make_files_df(spark, a="A,a,,ROW_NO,cells,x.y`z\n1,2,3,4,5,6"), str(tmp_path)
    )
    typed_df = spark.read.parquet(f"{tmp_path}/ps_vl.parquet").drop(
        "file_path", "row_no"
    )
    assert typed_df.first().asDict() == {
        "A": 1,
        "a_": 2,
        "_": 3,
        "ROW_NO_": 4,
        "cells": 5,
        "x.y`z": 6,
    }


def test_files_without_household_id_are_skipped_with_warning(spark, caplog):
    rows = [
        ("a", "PS_VL", "HHID\n 1\n1 \nNA"),
        ("b", "PS_BECA18", "X,HHID\n9,1"),
        ("no_key", "PS_TRABAJA", "hhid\n1"),
        ("other", "PS_UNKNOWN", "HHID\n2"),
    ]
    with caplog.at_level(logging.WARNING):
        flags_df = rosters.household_flags(
            literal_table(
                spark, rows, "file_path string, roster string, csv_text string"
            )
        )
    assert collect_sorted_rows(flags_df) == [("1", 1, 0, 0, 0, 0, 1, 0, 2)]
    assert caplog.messages == ["skipping no_key: it has no HHID column"]


def test_read_csv_preserves_leading_zeros_and_row_order(spark, tmp_path):
    (tmp_path / "module.csv").write_bytes(
        '\ufeff ID ,"Note"\r\n02,"two\nlines"\r\n01,x\r\n'.encode()
    )
    df = read_csv(spark, str(tmp_path / "module.csv"))
    assert df.columns == ["id", "note", "src_row"]
    assert [tuple(row)[:2] for row in df.orderBy("src_row").collect()] == [
        ("02", "two\nlines"),
        ("01", "x"),
    ]


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Lower the split size so that files of a few kilobytes span multiple partitions."""
    monkeypatch.setattr(csv_records, "LEAST_SPLIT_BYTES", 1_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "notes",
    [["plain", 'a "b", c'], ["two\nlines", '\n\n"\n,', "é", "long\n" * 5]],
    ids=["lines", "breaks"],
)
def test_large_file_is_split_across_tasks_and_preserves_row_order(
    spark, tmp_path, small_splits, notes
):
    rows = [(f"{i:05d}", notes[i % len(notes)]) for i in range(2_500)]
    with (tmp_path / "large.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("ID", "Note"), *rows[:9], (), *rows[9:]])
    actual = read_csv(spark, str(tmp_path / "large.csv")).orderBy("src_row").collect()
    assert [(row.id, row.note) for row in actual] == rows and len(
        {row.src_row[1] for row in actual}
    ) > 5

    (tmp_path / "small.csv").write_text("Note,ID\nother,x")
    chunks_df = csv_files.read_folder(spark, str(tmp_path)).checkpoint()
    expected = [
        (1, "x", "other"),
        *((row_no, *row) for row_no, row in enumerate(rows, 1)),
    ]
    assert collect_sorted_rows(
        csv_files.scan_columns(chunks_df, ["ID", "Note"]), "row_no", "ID", "Note"
    ) == sorted(expected)
    assert chunks_df.count() > 5


def test_read_csv_handles_unescaped_quotes_next_to_multiline_fields(
    spark, tmp_path, small_splits
):
    (tmp_path / "large.csv").write_text("ID,Note\n" + '1,5" pipe\n2,"a\nb"\n' * 500)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path)).groupBy("note").count()
    ) == [('5" pipe', 500), ("a\nb", 500)]


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("HHID,HV025\n001,1")
    (tmp_path / "part-1.csv").write_text("HV025,HHID\n1,002")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("copy", COPY_FORMATS)
def test_edge_case_text_round_trips_after_overwrite(spark, tmp_path, copy):
    rng = random.Random(6)
    rows = [
        tuple(random_edge_case_text(rng) or None for _ in range(3)) for _ in range(500)
    ]
    df = literal_table(
        spark, [*rows, ("007", "x" * 100_000, None)], "a string, b string, c string"
    )
    table = PublishedTable(spark, str(tmp_path / "table"), {})
    table.write(df, [copy])
    table.write(df, [copy])
    assert_same_rows(table.read(copy).drop("src_row"), df)


@pytest.fixture
def published(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "numbers"), {"id": "bigint"})
    table.write(spark.range(20_000, numPartitions=2))
    return table


def cut_in_half(part: Path) -> None:
    part.write_bytes(part.read_bytes()[: part.stat().st_size // 2])


def flip_a_late_byte(part: Path) -> None:
    content = bytearray(part.read_bytes())
    content[-6] ^= 0xFF
    part.write_bytes(content)


@pytest.mark.parametrize("damage", [cut_in_half, flip_a_late_byte, Path.unlink])
def test_load_falls_back_to_plain_copy_when_gzip_is_corrupt(published, damage):
    assert published.load(lambda df: df).copy == GZIP
    part = max(Path(published.path(GZIP)).glob("part-*"))
    part.with_name(f".{part.name}.crc").unlink()
    damage(part)
    loaded = published.load(lambda df: df.select("id"))
    assert (loaded.copy, loaded.path, loaded.rows.count()) == (
        PLAIN,
        published.path(PLAIN),
        20_000,
    )


def test_unrelated_errors_are_not_reported_as_corruption(published):
    with pytest.raises(Exception, match="no space left") as exc_info:
        published.load(
            lambda df: df.select(F.assert_true(F.col("id") < 0, "no space left"))
        )
    assert not isinstance(exc_info.value, CorruptTableError)


def test_load_raises_for_missing_or_corrupt_table(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "single"), {})
    with pytest.raises(FileNotFoundError):
        table.load(lambda df: df)
    Path(table.path(GZIP)).write_bytes(
        gzip.compress("\n".join(map(str, range(500_000))).encode())
    )
    cut_in_half(Path(table.path(GZIP)))
    with pytest.raises(CorruptTableError):
        table.load(lambda df: df)


def make_codebooks_df(spark, **contents):
    contents = {
        name: json.dumps(value) if isinstance(value, dict | list) else value
        for name, value in contents.items()
    }
    rows = [(name, f"{name}.json", text) for name, text in contents.items()]
    return literal_table(
        spark, rows, "module_name string, file_path string, json_text string"
    )
