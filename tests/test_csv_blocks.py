"""Tests for reading CSV files in blocks. All texts are synthetic."""

from dataclasses import replace

import pytest

from carecorpus.cli import main
from carecorpus.sources.corpus_files import CorpusFiles, read_corpus
from carecorpus.sources.csv_blocks import read_in_blocks
from tests.support import assert_rows_equal, random_texts

BLOCK_BYTES = 301
TEXT_FRAGMENTS = [
    "a",
    "word",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "é",
    "😀",
    '",\n"',
]


@pytest.fixture
def files(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", BLOCK_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield CorpusFiles("medquad", str(tmp_path), "csv", split_csv=True)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def write_csv(path, rows, line_terminator):
    def format_field(value):
        return (
            '"{}"'.format(value.replace('"', '""'))
            if isinstance(value, str)
            else value or ""
        )

    lines = (",".join(str(format_field(value)) for value in row) for row in rows)
    path.write_bytes(line_terminator.join(lines).encode())


def test_block_reader_round_trips_rows(spark, files, tmp_path):
    multi_block_texts = ["line\n" * BLOCK_BYTES, "x" * 3 * BLOCK_BYTES]
    texts = [
        None,
        "",
        "\n",
        *multi_block_texts,
        *random_texts(TEXT_FRAGMENTS, 150, 12),
        "",
        None,
    ]
    rows = [
        (row_id, *pair) for row_id, pair in enumerate(zip(texts, texts[::-1]), start=1)
    ]
    header = "row_id", "Question", " Answer "
    write_csv(tmp_path / "a.csv", [header, *rows[:80]], "\n")
    write_csv(
        tmp_path / "b.csv", [row[::-1] for row in [header, *rows[80:], ()]], "\r\n"
    )
    write_csv(tmp_path / "no_rows.csv", [header], "\n")
    assert_rows_equal(read_corpus(spark, files).drop("source"), rows)

    records_df = read_in_blocks(spark, [str(tmp_path / "a.csv")], "\n", "abc")
    assert records_df.select("_block").distinct().count() > 8


def test_generated_row_ids_match_single_task_read(spark, files, tmp_path):
    rows = [(f"q\n{i}", "a\n" * (i % 9)) for i in range(60)]
    header = "question", "answer"
    write_csv(tmp_path / "a.csv", [header, *rows[:30], (), header, *rows[30:]], "\n")
    expected = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    for split_csv in (True, False):
        numbered_df = read_corpus(
            spark, replace(files, row_id=None, split_csv=split_csv)
        )
        assert_rows_equal(numbered_df.drop("source"), expected)


@pytest.mark.parametrize(
    ("records", "refusal"),
    [
        ('1,q,5" tall\n2,q,a', "never closed"),
        ('1,q,5" tall\n2,q,6" tall', "wrong number of fields"),
        ("1,q,a\n2,q", "wrong number of fields"),
    ],
)
def test_raises_on_nonstandard_quoting_and_malformed_records(
    spark, files, tmp_path, records, refusal
):
    (tmp_path / "a.csv").write_text(f"row_id,question,answer\n{records}\n")
    with pytest.raises(Exception, match=refusal):
        read_corpus(spark, files).collect()


def test_cli_supports_split_csv(files, tmp_path, capsys):
    combined_header = "row_id", "input", "output", "question", "answer"
    write_csv(
        tmp_path / "a.csv",
        [combined_header, (1, "Mail\nme@example.org", "a", "q", "a")],
        "\n",
    )
    source_args = f"--counselling={files.path}", f"--medical={files.path}"
    main(["vet-patterns", *source_args, "--format=csv", "--split-csv"])
    assert "EMAIL" in capsys.readouterr().out
