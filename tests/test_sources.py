"""Tests for reading CSV deliveries. All malformed lines are synthetic."""

import csv
import io
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from registrum.datasets import COMPANIES, Dataset
from registrum.operators.cleaning import clean
from registrum.operators.profiling import with_inferred_types
from registrum.sources.delimited import read_folder
from registrum.sources.delivery import Delivery
from registrum.sources.lines import (
    LINE_SCHEMA,
    UNPACKED_OPTIONS,
    read_lines,
    source_file_name,
    unpack_lines,
)
from registrum.sources.records import parse_multiline_records, validate
from tests.crosscheck import assert_same_rows
from tests.registers import make_line_table, write_files

TRIPLES = Dataset("triples", ("a", "b", "c"))


def padded(fields):
    return tuple(field or None for field in [*fields, "", "", ""][:3])


def random_records(seed, count):
    """Return valid records containing quotes, delimiters and newlines, and their physical lines."""
    rng = random.Random(seed)

    def generate_field():
        return "".join(rng.choices('ab é#\\";\n', k=rng.randint(0, 5)))

    records = [
        [generate_field() for _ in range(rng.randint(2, 4))] for _ in range(count)
    ]
    buffer = io.StringIO()
    for record in records:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer, delimiter=";", quoting=quoting, lineterminator="\n"
        ).writerow(record)
        buffer.write(rng.choice(["", "", "", "\n", "  \n"]))
    return records, buffer.getvalue().split("\n")


def test_lenient_load(spark, tmp_path):
    files = {
        "one.csv": ['007;"ACME ""X""; \\";  ', "", "   ", "short", "1;2;3;4", '"";;""'],
        "two.csv": ['1;"never closed;2', 'tail";"x";y', '"O" BOM;2;"'],
        "two.csv.tmp": ["not;this;one"],
        "notes.txt": ["nor;this;one"],
    }
    expected = [
        ("007", 'ACME "X"; \\', "  "),
        ("short", None, None),
        ("1", "2", "3"),
        (None, None, None),
        ("1", "never closed;2", None),
        ('tail"', "x", "y"),
        ('"O" BOM', "2", None),
    ]
    assert_same_rows(
        read_folder(spark, write_files(tmp_path, files), TRIPLES), expected
    )


def test_lenient_load_matches_python_csv_module(spark, tmp_path):
    records, _ = random_records(seed=1, count=3000)
    records = [[field.replace("\n", "") for field in record] for record in records]
    with open(tmp_path / "data.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=";").writerows(records)
    assert_same_rows(read_folder(spark, str(tmp_path), TRIPLES), map(padded, records))


def test_column_pruning_does_not_change_parsed_values(spark, tmp_path):
    suffixes = (
        "".join(chars) for length in range(7) for chars in product('a";', repeat=length)
    )
    lines = [f"{index};{suffix}" for index, suffix in enumerate(suffixes)]
    df = read_folder(spark, write_files(tmp_path, {"a.csv": lines}), TRIPLES)
    assert_same_rows(df.select("a", "c"), [(row.a, row.c) for row in df.collect()])


def test_reads_latin1_encoding(spark, tmp_path):
    input_dir = write_files(tmp_path, {"old.csv": ["1;AÇAÍ;2"]}, encoding="latin-1")
    df = read_folder(spark, input_dir, TRIPLES, encoding="ISO-8859-1")
    assert read_lines(spark, input_dir, "ISO-8859-1").first().texto == "1;AÇAÍ;2"
    assert_same_rows(df, [("1", "AÇAÍ", "2")])


def test_missing_directory_raises_and_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_folder(spark, str(tmp_path), TRIPLES).count() == 0
    assert read_lines(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_folder(spark, str(tmp_path / "absent"), TRIPLES)


def test_type_inference_drops_leading_zeros_and_supports_cleaning(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": ["00000123;ACME;2062;49;1000,50;01;"]})
    df = clean(with_inferred_types(read_folder(spark, input_dir, COMPANIES)), COMPANIES)
    assert df.columns == list(COMPANIES.columns)
    assert_same_rows(df, [(123, "ACME", 2062, 49, 1000.5, 1, None)])


def test_special_characters_and_unclosed_quotes_in_files_and_archives(
    spark, register_of, tmp_path
):
    lines = ["\t", " \x01", "a\uffffb;\0;c", '1;2;"', '"', '"a;";"b""";"c;"', " 1;2"]
    expected = [["\t"], [" \x01"], ["a\uffffb", "\0", "c"], ["1", "2"], []]
    expected += [["a;", 'b"', "c;"], [" 1", "2"]]
    write_files(tmp_path / "empresas", {"a.csv": lines})
    plain = Delivery(spark, str(tmp_path), COMPANIES)
    archived = Delivery(
        spark, register_of(empresas_csv=make_line_table({"a.csv": lines})), COMPANIES
    )
    for df in (plain.raw(), archived.raw(), archived.raw_in_place()):
        assert_same_rows(df.select(df.columns[:3]), map(padded, expected))


def test_raises_when_both_csv_files_and_archive_exist(spark, register_of):
    data_dir = register_of()
    write_files(Path(data_dir, "empresas"), {"a.csv": ["1"]})
    with pytest.raises(ValueError, match="keep one"):
        Delivery(spark, data_dir, COMPANIES).raw()


def test_line_order_is_preserved_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    large_file_lines = [f"line {index}" if index % 9 else "" for index in range(900)]
    files = {"a b+c.csv": large_file_lines, "b.csv": ["x"]}
    lines = (
        read_lines(spark, write_files(tmp_path, files)).orderBy("linha_id").collect()
    )
    assert [(line.arquivo, line.texto) for line in lines] == [
        (name, text) for name, file_lines in files.items() for text in file_lines
    ]


def test_unpacked_lines_match_source_files(spark, tmp_path):
    files = {
        "x=1%41.csv": ["1;2;3", "", "4;5;6"],
        "y.csv": ["7"],
        "y.csv.tmp": ["8;8;8"],
    }
    unpack_dir = str(tmp_path / "unpacked")
    unpack_lines(spark.createDataFrame(make_line_table(files), LINE_SCHEMA), unpack_dir)
    df = read_folder(spark, unpack_dir, TRIPLES, **UNPACKED_OPTIONS).select(
        source_file_name(), "*"
    )
    expected = [
        ("x=1%41.csv", *"123"),
        ("x=1%41.csv", *"456"),
        ("y.csv", "7", None, None),
    ]
    assert_same_rows(df, expected)


def test_every_line_is_accepted_rejected_or_blank(spark):
    lines = [
        "1;2;3",
        '"1";"a;b";""',
        ";2;3",
        "",
        "  ",
        "1;2",
        "1;2;3;",
        '1;"2;3',
        '1;2"x;3',
    ]
    lines_df = spark.createDataFrame(
        make_line_table({"a.csv": lines, "a.txt": ["x"]}), LINE_SCHEMA
    )
    result = validate(lines_df, TRIPLES, require_key=True)
    assert_same_rows(
        result.accepted.drop("linha_id"), [("1", "2", "3"), ("1", "a;b", None)]
    )
    assert_same_rows(
        result.rejected.select("texto", "reason", "field_count"),
        [
            (";2;3", "missing_key", 3),
            ("1;2", "too_few_fields", 2),
            ("1;2;3;", "too_many_fields", 4),
            ('1;"2;3', "quoting", None),
            ('1;2"x;3', "quoting", None),
        ],
    )


def test_unicode_noncharacter_does_not_corrupt_next_line(spark):
    rows = make_line_table({"a.csv": ["1;a\uffffb;c", "2;d;e"]})
    accepted_df = validate(
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1), TRIPLES
    ).accepted
    assert_same_rows(
        accepted_df.drop("linha_id"), [("1", "a\uffffb", "c"), ("2", "d", "e")]
    )


def test_drops_extra_fields_from_very_wide_row(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": ["1;2;3" + ";x" * 50_000]})
    assert_same_rows(read_folder(spark, input_dir, TRIPLES), [("1", "2", "3")])


@pytest.mark.usefixtures("as_if_large")
def test_multiline_records_across_splits_and_chunks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.shuffle.partitions", "23")
    (records_a, lines_a), (records_b, lines_b) = random_records(
        2, 1500
    ), random_records(3, 100)
    input_dir = write_files(tmp_path, {"a.csv": lines_a, "b.csv": lines_b})
    df = parse_multiline_records(read_lines(spark, input_dir), TRIPLES)
    assert_same_rows(df, map(padded, records_a + records_b))


@pytest.mark.usefixtures("as_if_large")
def test_unclosed_quote_terminates_at_end_of_file(spark):
    filler = [f"x;{index}" for index in range(60)]
    files = {"a.csv": ["1;2;3", '4;"open', *filler], "b.csv": ["5;6;7"]}
    df = parse_multiline_records(
        spark.createDataFrame(make_line_table(files), LINE_SCHEMA), TRIPLES
    )
    rest_of_file = "\n".join(["open", *filler])
    assert_same_rows(df, [("1", "2", "3"), ("4", rest_of_file, None), ("5", "6", "7")])
