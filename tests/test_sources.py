"""Test the readers for downloads and files. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json

import pytest
from hypothesis import strategies as st
from epiledger.sources import files
from epiledger.sources.csv_inference import parse_with_inferred_types
from tests.builders import documents, collect_sorted_rows

MALFORMED_JSON = [
    "",
    "<html>busy</html>",
    '[{"country": "Arvo"}, {"country": "Bor',
    '{"country": "Arvo"}',
    '[{"country": "Arvo"}] []',
    '[{"country": "Arvo"},]',
    '[{"country": "Arvo"}, {"country": oops}, {"country": "Borda"}]',
    '[{"country": {"name": "Arvo"}}]',
    "[{'country': 'Arvo'}]",
    "[1]",
    "[null]",
    '[{"weekly_count": Infinity}]',
    '[{"extra": -Infinity}]',
]

FIELD_TEXT_STRATEGY = st.text(' ",;#\\\tNAé報', max_size=5)


def test_types_are_inferred_from_all_files(spark):
    bodies = ['a,b,c,d\n 1 ,2,"4,5",NA', "a,b,c,d\n-3,2.5,6,\nx,x"]
    df = parse_with_inferred_types(documents(spark, *bodies))
    assert df.dtypes[-4:] == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "string"),
    ]
    assert collect_sorted_rows(df, *"abcd") == [
        (-3, 2.5, "6", None),
        (1, 2.0, "4,5", None),
    ]


def test_columns_are_mapped_by_per_file_header(spark):
    bodies = ["k,a,b\n1,x,2", 'B*,K,"New, One"\n3,4,y', "k,a,A\n5,6,7", "k,(%)\n8,9"]
    df = parse_with_inferred_types(documents(spark, *bodies))
    assert df.columns == ["file_id", "file_name", "position", "b", "k", "a", "new_one"]
    assert collect_sorted_rows(df, "k", "a", "b", "new_one") == [
        (1, "x", 2, None),
        (4, None, 3, "y"),
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("k,a,b\n1,2,3\n")
    (tmp_path / "2.csv").write_text("k,b,a\n4,5,6\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, str(tmp_path)).collect()


def test_read_documents_reads_whole_files_and_strips_bom(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.csv").write_bytes("a\r\né\n".encode("utf-8-sig"))
    (tmp_path / "b.csv").write_text("b")
    df = files.read_documents(spark, str(tmp_path))
    assert collect_sorted_rows(df, "body") == [("a\r\né\n",), ("b",)]
    assert df.select("file_id").distinct().count() == 2


def test_read_csv_keeps_decimal_commas_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,people,density\n"A ""B""",7,"48,0"\nC,NA,\n')
    assert collect_sorted_rows(files.read_csv(spark, str(tmp_path))) == [
        ('A "B"', 7, "48,0"),
        ("C", None, None),
    ]


@pytest.mark.parametrize(
    ("body", "lines"),
    [('[{"a": 1},\n {"b": "x"}]', False), ('{"a": 1}\n{"b": "x"}', True)],
)
def test_read_json_supports_arrays_and_json_lines(spark, tmp_path, body, lines):
    (tmp_path / "a.json").write_text(body)
    assert collect_sorted_rows(files.read_json(spark, str(tmp_path), lines=lines)) == [
        (None, "x"),
        (1, None),
    ]
