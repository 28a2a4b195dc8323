"""Tests that TSV files parse identically whether read whole or in multiple splits.

All malformed files are synthetic.
"""

import gzip
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform, when

from tests.support import assert_same_rows, get_executed_plan, write_tsv
from tillhouse.functions.records import has_valid_quoting, unquote
from tillhouse.session import overridden
from tillhouse.sources.chunks import SMALL_FILE_BYTES, read_chunks
from tillhouse.sources.tsv import FileRefused, read_records, read_tsv

HEADER = ["a", "b", "c"]


@pytest.fixture(params=["in one piece", "in splits"])
def read(request, spark):
    """Provide a reader that returns a file's header and sorted records, each a list of fields or ``[error_code]``."""

    def read_file(path):
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
            file = read_tsv(
                spark,
                str(path),
                SMALL_FILE_BYTES if request.param == "in one piece" else 0,
            )
            records = file.records.select(
                "fault", transform("fields", unquote)
            ).collect()
        return file.header, sorted(
            [error_code] if error_code else fields for error_code, fields in records
        )

    return read_file


def write_file(tmp_path, content, name="file.tsv"):
    path = tmp_path / name
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_preserves_quotes_tabs_and_line_breaks(read, tmp_path, line_end):
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        "\t",
        "\n",
        "\n",
        "\r\n",
        "x",
        "é",
        "\\",
        " ",
        "#",
        "\0",
        "long " * 9,
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 6]))) for _ in HEADER]
        for _ in range(200)
    ]
    assert read(write_tsv(tmp_path / "file.tsv", HEADER, rows, line_end)) == (
        HEADER,
        sorted(rows),
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.lists(st.text('"\t\nx', max_size=5), min_size=3, max_size=3),
        min_size=20,
        max_size=40,
    )
)
def test_arbitrary_fields_round_trip(read, tmp_path_factory, rows):
    assert read(
        write_tsv(tmp_path_factory.mktemp("file") / "file.tsv", HEADER, rows)
    ) == (HEADER, sorted(rows))


def test_field_can_span_splits_and_contain_record_like_text(read, tmp_path):
    rows = [
        ["1", "pasted:\n" + "7\t8\t9\n" * 80 + "a\tb\tc\n\nend", "3"],
        ["7", "8", "9"],
    ]
    assert read(write_tsv(tmp_path / "file.tsv", HEADER, rows)) == (HEADER, rows)


def test_parses_file_with_all_fields_quoted(read, tmp_path):
    path = write_file(
        tmp_path,
        '"a"\t"b"\t"c"\r\n'
        + '"1"\t"say ""hi"""\t""\r\n' * 9
        + '"2"\t"\n""\t""\t""\n"\t"3"\r\n',
    )
    assert read(path) == (
        HEADER,
        [["1", 'say "hi"', ""]] * 9 + [["2", '\n"\t"\t"\n', "3"]],
    )


def test_quotes_inside_unquoted_field_are_literal(read, tmp_path):
    path = write_file(
        tmp_path, 'a\tb\tc\n12" pipe\tsay ""hi""\t \\"x\n1\t"two\nlines"\t3"'
    )
    assert read(path) == (
        HEADER,
        [["1", "two\nlines", '3"'], ['12" pipe', 'say ""hi""', ' \\"x']],
    )


def test_empty_short_and_long_records(read, tmp_path):
    path = write_file(tmp_path, "\ufeffa\tb\tc\n\n\t\t\n1\n \n1\t2\t3\t\n\r\na\tb\tc\n")
    assert read(path) == (
        HEADER,
        [["", "", ""], [" "], ["1"], HEADER, ["too_many_fields"]],
    )


@pytest.mark.parametrize(
    "record",
    [
        '1\t"never closed\t3',
        '1\t"closed" early\t3',
        '1\t"two\nlines"x\t3',
        '1\t"open\n7\t"8"\t9\nend"\t3',
    ],
)
def test_flags_malformed_quoting(read, tmp_path, record):
    _, records = read(write_file(tmp_path, f"a\tb\tc\n{record}\n" + "4\t5\t6\n" * 50))
    assert ["broken_quoting"] in records


def test_part_files_must_have_same_header(read, tmp_path):
    write_file(tmp_path, "a\tb\tc\n1\t2\t3\n", "one.tsv")
    write_file(tmp_path, "", "empty.tsv")
    (tmp_path / "two.tsv.gz").write_bytes(gzip.compress(b"a\tb\tc\n4\t5\t6\n"))
    assert read(tmp_path) == (HEADER, [["1", "2", "3"], ["4", "5", "6"]])
    write_file(tmp_path, "c\tb\ta\n", "three.tsv")
    assert ["differing_header"] in read(tmp_path)[1]


def test_rejects_missing_or_empty_file(spark, tmp_path):
    with pytest.raises(FileRefused, match="missing_file"):
        read_tsv(spark, str(tmp_path / "absent.tsv"))
    with pytest.raises(FileRefused, match="empty_file"):
        read_tsv(spark, str(write_file(tmp_path, "")))


def test_reads_small_file_without_shuffle(spark, tmp_path):
    path = write_tsv(tmp_path / "file.tsv", HEADER, [["1", "two\nlines", "3"]])
    assert "Exchange" not in get_executed_plan(read_tsv(spark, path).records)


def test_header_is_first_non_empty_record(read, tmp_path):
    path = write_file(tmp_path, '\r\n\n"a\nz"\tb\r1\t2\n')
    assert read(path) == (["a\nz", "b"], [["1", "2"]])


@pytest.mark.parametrize("header", ['a\tb\t"c" x', 'a\tb\t"c'])
def test_rejects_header_with_malformed_quoting(read, tmp_path, header):
    with pytest.raises(FileRefused, match="broken_quoting"):
        read(write_file(tmp_path, f"{header}\n1\t2\t3\n"))


@pytest.mark.parametrize("text", ["a\tb\n1\tCafé\r\n", "a\tCafé"])
def test_flags_latin_1_in_header_or_data_as_invalid_utf8(read, tmp_path, text):
    assert ["invalid_utf8"] in read(write_file(tmp_path, text.encode("latin-1")))[1]


@pytest.mark.parametrize(
    "name, small_file_bytes", [("[1] a.tsv.gz", SMALL_FILE_BYTES), ("{2}.tsv", 0)]
)
def test_compressed_or_large_file_is_read_by_line_with_cr_line_endings(
    spark, tmp_path, name, small_file_bytes
):
    content = b"a\tb\r" + b"1\t2\r" * 1000
    write_file(
        tmp_path, gzip.compress(content) if name.endswith(".gz") else content, name
    )
    assert [
        row.text
        for row in read_chunks(spark, str(tmp_path), small_file_bytes).collect()
    ].count("1\t2") == 1000


def test_finds_header_after_many_blank_lines_in_large_file(spark, tmp_path):
    file = read_tsv(
        spark,
        str(write_file(tmp_path, "\n" * 70_000 + "a\tb\n1\t2\n")),
        small_file_bytes=0,
    )
    assert (file.header, [row.text for row in file.records.collect()]) == (
        ["a", "b"],
        ["1\t2"],
    )


@pytest.mark.parametrize(
    "start", [b"", b"a\t" * 30 + b"\n" + b"1\t" * 30 + b"\n"], ids=["narrow", "wide"]
)
def test_random_bytes_parse_identically_whole_and_in_splits(spark, tmp_path, start):
    rng = random.Random(11)
    tokens = [
        b'"',
        b'"',
        b"\t",
        b"\t",
        b"\n",
        b"\r",
        b"\r\n",
        b"x",
        b"word",
        "\ufeff".encode(),
    ] * 40 + [b"\xe9"]
    for num_tokens in range(150):
        write_file(
            tmp_path,
            start + b"".join(rng.choices(tokens, k=num_tokens)),
            str(num_tokens),
        )

    def parse_files(small_file_bytes):
        records = read_records(spark, str(tmp_path), small_file_bytes).collect()
        invalid_files = {record.file for record in records if not record.is_utf8}
        valid_df = spark.createDataFrame(
            [record for record in records if record.file not in invalid_files]
        )
        text = when(has_valid_quoting(col("text")), col("text"))
        return invalid_files, valid_df.select("file", "is_header", text).collect()

    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        (invalid_files, records), (invalid_files_in_splits, records_in_splits) = (
            parse_files(SMALL_FILE_BYTES),
            parse_files(0),
        )
    assert invalid_files == invalid_files_in_splits
    assert_same_rows(records, records_in_splits)
