"""Test source file parsing and bronze ingestion. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmart.plans.bronze import ingest_file, load_bronze
from starmart.sources import csv_text, json_text
from starmart.sources.archive import build_manifest, read_landing_area
from starmart.sources.formats import read_csv, read_file, read_json
from starmart.sources.landing import LandingError
from tests.support import assert_rows, make_df, session_settings, write_files

EDGE_CASE_CSV = 'id,text\n1," a, ""b"" "\n2,"two\nlines"\n3,back\\slash\\\n4,ヴ\n5,\n5,""\n6,"a\r\nb"\n'
EDGE_CASE_ROWS = [
    (1, ' a, "b" '),
    (2, "two\nlines"),
    (3, "back\\slash\\"),
    (4, "ヴ"),
    (5, None),
    (5, None),
    (6, "a\r\nb"),
]


def make_archive_df(spark, *contents: str):
    files = [(str(index), content) for index, content in enumerate(contents)]
    return make_df(spark, "path string, content string", files)


def test_each_landing_file_overwrites_matching_bronze_table(spark, warehouse, tmp_path):
    write_files(
        tmp_path,
        {
            "Dim Users.v2.CSV": EDGE_CASE_CSV,
            "tags.json": '[{"id": 1, "tags": ["a"]},\n {"id": 2}]',
            "_SUCCESS": "skipped",
            "empty.csv": "",
            "archive/old.csv": "id\n9\n",
            "unfinished.csv/part-0.csv": "id\n9\n",
        },
    )
    spark.range(4, numPartitions=2).write.parquet(str(tmp_path / "in_parts.parquet"))
    for _ in range(2):
        tables = load_bronze(str(tmp_path), warehouse.bronze)

    assert tables == ["dim_users_v2", "in_parts", "tags"]
    assert_rows(warehouse.bronze.read("dim_users_v2"), EDGE_CASE_ROWS)
    assert_rows(warehouse.bronze.read("tags"), [(1, ["a"]), (2, None)])
    assert warehouse.bronze.read("in_parts").count() == 4


@pytest.mark.parametrize("second_file", ["x.json", "X.csv", "notes.txt", "README"])
def test_load_fails_fast_on_name_collision_or_unknown_format(
    warehouse, tmp_path, second_file
):
    write_files(tmp_path, {"x.csv": "id\n1\n", second_file: "{}"})
    with pytest.raises(LandingError, match=second_file):
        load_bronze(str(tmp_path), warehouse.bronze)
    assert not warehouse.bronze.table("x").exists()


def test_missing_directory_raises_and_empty_directory_loads_nothing(
    warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_bronze(str(tmp_path / "missing"), warehouse.bronze)
    assert load_bronze(str(tmp_path), warehouse.bronze) == []


def test_explicit_format_and_schema_override_extension_and_inference(
    warehouse, tmp_path
):
    write_files(tmp_path, {"codes[1].txt": "code\n007\n"})
    for _ in range(2):
        file = str(tmp_path / "codes[1].txt")
        table = ingest_file(
            file, warehouse.bronze, "csv", "append", schema="code string"
        )
    assert_rows(table.read(), [("007",), ("007",)])


def test_unknown_formats_and_modes_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="xml"):
        read_file(spark, "anything", "xml")
    with pytest.raises(ValueError, match="upsert"):
        ingest_file("anything.csv", warehouse.bronze, mode="upsert")


def test_large_csv_is_split_unless_it_has_multiline_records(spark, tmp_path):
    splittable_csv = "id,text\n" + "".join(
        f'{number},"a, ""b"""\n' for number in range(20)
    )
    write_files(tmp_path, {"plain.csv": splittable_csv, "tricky.csv": EDGE_CASE_CSV})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        split_df = read_csv(spark, str(tmp_path / "plain.csv"))
        assert split_df.rdd.getNumPartitions() > 1
        assert_rows(split_df, [(number, 'a, "b"') for number in range(20)])
        assert_rows(read_csv(spark, str(tmp_path / "tricky.csv")), EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "text, ids",
    [
        ('{\n"id": 1\n}', [1]),
        ('[{"id": 1}, {"id": 2}]', [1, 2]),
        ('[\n{"id": 1},\n{"id": 2}\n]', [1, 2]),
        ('\n{"id": 1}\n{"id": 2}\n', [1, 2]),
    ],
)
def test_read_json_returns_all_records_for_each_layout(spark, tmp_path, text, ids):
    write_files(tmp_path, {"a.json": text})
    assert_rows(read_json(spark, str(tmp_path / "a.json")), [(value,) for value in ids])


def test_truncated_json_file_raises(spark, tmp_path):
    write_files(tmp_path, {"a.json": '[{"id": 1},\n{"id":'})
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json(spark, str(tmp_path / "a.json")).collect()


def test_builds_archive_manifest_from_landing_area(spark, tmp_path: Path):
    root = tmp_path / "landing area"
    write_files(
        root,
        {"mon/Dim Users.csv": "é", "mon/dim_users.json": "{}", "mon/old/x.csv": "x"},
    )
    assert_rows(
        build_manifest(read_landing_area(spark, str(root))),
        [
            ("mon/Dim Users.csv", "mon", 2, "csv", "dim_users", "clash"),
            ("mon/dim_users.json", "mon", 2, "json", "dim_users", "clash"),
        ],
    )


def test_csv_records_are_parsed_or_rejected_with_raw_line(spark):
    lines = [
        "\ufeff Day ,ID,x",
        '2025-01-31, 007 ,"a,b"',
        "",
        "never,x,",
        "never,1,",
        '1,2"x,3',
    ]
    records_df = csv_text.parse_records(
        make_archive_df(spark, "\r\n".join(lines)),
        {"id": "bigint", "day": "date", "absent": "string"},
    )
    assert_rows(
        records_df.drop("path"),
        [
            (2, "ok", 7, date(2025, 1, 31), None, None),
            (4, "bad_id", None, None, None, "never,x,"),
            (5, "bad_day", None, None, None, "never,1,"),
            (6, "bad_shape", None, None, None, '1,2"x,3'),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a, "b" ' * 50_000
    escaped = text.replace('"', '""')
    archive_df = make_archive_df(
        spark, f'location,updated_at\n"{escaped}",2025-01-01 00:00:00'
    )
    record = csv_text.parse_records(archive_df).first()
    assert (record.location, record.updated_at) == (text, datetime(2025, 1, 1))


def test_type_inference_scans_all_rows(spark):
    archive_df = make_archive_df(
        spark, "id,code,none\n" + "1,01,\n" * 5000 + "x,2.5,\nshort\n"
    )
    assert_rows(
        csv_text.infer_types(archive_df).drop("path"),
        [
            (1, "id", "string", 5001, False),
            (2, "code", "double", 5001, True),
            (3, "none", "string", 0, False),
        ],
    )


def test_json_file_is_parsed_as_single_document_or_marked_corrupt(spark):
    corrupt = ['{"n": 1} {"n": 2}', '{"n": 1}]']
    archive_df = make_archive_df(spark, '[{"n": 1}, {"n": "2"}]', "[]", *corrupt)
    assert_rows(
        json_text.parse_documents(
            archive_df, {"n": ("$.n", json_text.json_integer)}
        ).drop("path"),
        [
            (1, "ok", 1, None),
            (2, "ok", None, None),
            *((0, "corrupt", None, t) for t in corrupt),
        ],
    )


parametrize_split_sizes = pytest.mark.parametrize("split_bytes", ["10", "1m"])


@parametrize_split_sizes
@pytest.mark.parametrize(
    "text, rows",
    [
        ("id,name\n007,a\nid,name\n", [("007", "a"), ("id", "name")]),
        ("id,name\n007,a\n   \n\n2\n", [("007", "a"), ("   ", None), ("2", None)]),
        ('id,name\r\n1,"a\r\nb"\r\n2,"c\nd"\r\n', [(1, "a\r\nb"), (2, "c\nd")]),
        ('\ufeffid,name\r\n1,"a,b"\r\n\r\n2\r\n', [(1, "a,b"), (2, None)]),
    ],
)
def test_csv_rows_and_types_do_not_depend_on_split_size(
    spark, tmp_path, split_bytes, text, rows
):
    write_files(tmp_path, {"a.csv": text})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows(read_csv(spark, str(tmp_path / "a.csv")).select("id", "name"), rows)


@parametrize_split_sizes
def test_extra_csv_fields_raise(spark, tmp_path, split_bytes):
    write_files(tmp_path, {"a.csv": "id,name\n1,a\n2,b,,extra\n"})
    settings = session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    )
    with settings, pytest.raises(PySparkException, match="2,b,,extra"):
        read_csv(spark, str(tmp_path / "a.csv")).count()


@pytest.mark.parametrize(
    "text", ['{\n"id": 1\n}\n{"id": 2}\n{"id": 3}', '{"id": 1} {"id": 2}']
)
def test_concatenated_json_documents_raise(spark, tmp_path, text):
    write_files(tmp_path, {"a.json": text})
    with pytest.raises(ValueError, match="one JSON document"):
        read_json(spark, str(tmp_path / "a.json"))


def test_duplicate_json_key_does_not_drop_records(spark):
    archive_df = make_archive_df(
        spark, '[{"article_id": 1}, {"article_id": 2, "x": 1, "x": 2}]'
    )
    assert_rows(
        json_text.parse_documents(archive_df).select("article_id"), [(1,), (2,)]
    )


def test_archive_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "mon/a.csv": "x",
        "mon/b.csv": "",
        "mon/_c.csv": "é",
        "mon/.d": "",
        "_tue/e.csv": "y",
    }
    write_files(tmp_path, files)
    assert_rows(
        read_landing_area(spark, str(tmp_path)).drop("landed_at"), files.items()
    )
