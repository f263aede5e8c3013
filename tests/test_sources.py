"""Tests for readers and writers. All file contents are synthetic, some deliberately corrupted."""

import csv
import gzip
import json
import os
from itertools import permutations, product
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from carecorpus.frames import collect_bounded, derive
from carecorpus.operators.records import to_finetune_records
from carecorpus.policy import SitePolicy
from carecorpus.sources.corpus_files import (
    CorpusFiles,
    read_corpus,
    read_file_batch,
    read_sources,
    log_row_counts,
    stream_source_files,
)
from carecorpus.sources.record_files import parse_lines, read_record_files
from carecorpus.sources.sinks import new_run
from carecorpus.sources.tables import Tables
from carecorpus.storage import get_shared_folder
from carecorpus.streaming.feeds import Schedule
from tests.support import (
    assert_rows_equal,
    read_json_lines,
    random_texts,
    make_record_line,
    collect_sorted_rows,
)

EDGE_CASE_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "é",
    "😀",
    "\xa0",
    "a",
    "null",
]
EDGE_CASE_TEXTS = [
    text for text in random_texts(EDGE_CASE_FRAGMENTS, count=400, longest=6) if text
]


def test_lines_are_classified_strictly(table):
    valid = '{"text": "a", "source": "b"}'
    lines_by_status = {
        "ok": [
            valid,
            f" \t{valid} ",
            '{"text": 1, "x": [{}], "text": "a", "source": ""}',
        ],
        "blank": ["", " \t", "\xa0"],
        "incomplete": [
            "{}",
            '{"text": 7, "source": "b"}',
            '{"Text": "a", "source": "b"}',
        ],
        "malformed": [
            valid[:-1],
            valid + valid,
            f"{valid},{valid}",
            valid + "]}",
            valid + " x",
            f"[{valid}]",
            valid.replace('"', "'"),
            valid.replace("}", ",}"),
            valid.replace("}", ', "x": NaN}'),
            valid.replace("a", "\t"),
            "null",
            "7",
            '""',
            "[]",
        ],
    }
    expected = [
        (line, status) for status, lines in lines_by_status.items() for line in lines
    ]
    lines_df = table([(line, line) for line, _ in expected], "raw string, line string")
    assert_rows_equal(parse_lines(lines_df).select("raw", "status"), expected)


def test_optional_fields_with_wrong_types_are_null(table):
    optional_fields = [
        {"timestamp": "t", "metadata": {"question_length": 3, "answer_length": -4}},
        {"timestamp": 5, "metadata": {"question_length": "3", "answer_length": 4.0}},
        {"metadata": {"question_length": 2**31, "answer_length": True}},
        {"metadata": [1]},
    ]
    lines = [
        (json.dumps({"text": "é😀", "source": "s"} | fields),)
        for fields in optional_fields
    ]
    parsed_df = parse_lines(table(lines, "line string"))
    assert_rows_equal(
        parsed_df.select("text", "timestamp", "question_length", "answer_length"),
        [("é😀", "t", 3, -4)] + [("é😀", None, None, None)] * 3,
    )


def test_nested_duplicate_keys_do_not_make_line_malformed(table):
    duplicate_key_json = '{"x": 1, "x": 2}'
    cases = {
        '"text": "", "metadata": {"question_length": 1, "x": 1, "x": 2}': ("ok", 1),
        f'"text": "", "metadata": {{"answer_length": {duplicate_key_json}, "question_length": 2}}': (
            "ok",
            2,
        ),
        f'"text": "", "timestamp": {duplicate_key_json}, "metadata": {{"question_length": 3}}': (
            "ok",
            3,
        ),
        f'"text": {duplicate_key_json}': ("incomplete", None),
    }
    lines = [(f'{{"source": "b", {members}}}',) for members in cases]
    parsed_df = parse_lines(table(lines, "line string"))
    assert_rows_equal(
        parsed_df.select("status", "question_length"), list(cases.values())
    )


def test_record_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    lines = [make_record_line(str(line_id), "a", "s") for line_id in range(1, 301)]
    (tmp_path / "test.jsonl").write_text("\n".join([*lines, "", "{"]) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    parsed_df = read_record_files(session, str(tmp_path), ["test"])
    assert_rows_equal(
        parsed_df.select("line_id", "status", "text"),
        [
            (line_id, "ok", f"Question: {line_id}\nAnswer: a")
            for line_id in range(1, 301)
        ]
        + [(301, "blank", None), (302, "malformed", None)],
    )


def test_missing_split_raises_unless_missing_ok(spark, tmp_path):
    (tmp_path / "train.jsonl").write_text(make_record_line("q", "a", "s"))
    with pytest.raises(FileNotFoundError, match="validation"):
        read_record_files(spark, str(tmp_path))
    lines_df = read_record_files(spark, str(tmp_path), missing_ok=True)
    assert collect_sorted_rows(lines_df, "line_id", "split") == [(1, "train")]


def test_json_field_matching_ignores_case_and_surrounding_whitespace(spark, tmp_path):
    records = [
        {"row_id": 1, "Question": ' "q"\n', " Answer ": "", "other": {"x": [1]}},
        {"ROW_ID": 2, "question": "é", "answer": None},
        {"row_id": 3},
    ]
    (tmp_path / "a.jsonl").write_text("\n\n".join(map(json.dumps, records)))
    datasets = [
        CorpusFiles("one", str(tmp_path)),
        CorpusFiles("two", str(tmp_path / "*.jsonl")),
    ]
    pairs_df = read_sources(spark, datasets)
    assert_rows_equal(
        pairs_df.filter("source = 'one'"),
        [("one", 1, ' "q"\n', ""), ("one", 2, "é", None), ("one", 3, None, None)],
    )
    assert log_row_counts(spark, datasets) == {"one": 3, "two": 3}


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet", "orc"])
def test_rows_without_ids_are_numbered(spark, table, tmp_path, file_format):
    raw_df = table(
        [("z,1", "a\nb"), ("y", "c")], "Input string, OUTPUT string"
    ).coalesce(1)
    raw_df.write.format(file_format).option("header", True).save(str(tmp_path / "raw"))
    files = CorpusFiles(
        "s", str(tmp_path / "raw"), file_format, "input", "output", row_id=None
    )
    assert_rows_equal(
        read_corpus(spark, files), [("s", 1, "z,1", "a\nb"), ("s", 2, "y", "c")]
    )


def collect_streamed_rows(spark, files, tmp_path, files_per_batch=1):
    rows = []

    def collect_batch(batch_df):
        rows.extend(read_file_batch(batch_df, [files]).collect())

    stream_df = stream_source_files(spark, [files], files_per_batch)
    Schedule(str(tmp_path / "checkpoint")).update(
        stream_df, collect_batch
    ).awaitTermination()
    return rows


def quoted(value):
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


@pytest.mark.parametrize(
    ("file_format", "line_end"), [("json", "\n"), ("csv", "\n"), ("csv", "\r\n")]
)
def test_batch_and_streaming_reads_preserve_text(
    spark, tmp_path, file_format, line_end
):
    texts = [*EDGE_CASE_TEXTS, "", None]
    expected = [
        ("s", row_id, text, texts[-row_id]) for row_id, text in enumerate(texts)
    ]
    column_names = "row_id", " Answer ", "Question"

    (tmp_path / "raw").mkdir()
    for part in range(2):
        rows = [
            (row_id, answer, question)
            for _, row_id, question, answer in expected[part::2]
        ]
        header = "\ufeff" * part + ",".join(column_names)
        lines_by_format = {
            "json": [json.dumps(dict(zip(column_names, row))) for row in rows],
            "csv": [header, *(",".join(map(quoted, row)) for row in rows)],
        }
        text = line_end.join(lines_by_format[file_format]) + line_end
        (tmp_path / "raw" / str(part)).write_bytes(text.encode())
    files = CorpusFiles("s", str(tmp_path / "raw"), file_format)
    assert_rows_equal(read_corpus(spark, files), expected)
    assert (
        sorted(row[:4] for row in collect_streamed_rows(spark, files, tmp_path))
        == expected
    )


def test_malformed_csv_records_and_mismatched_headers_are_reported(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = [
        "row_id,question,answer",
        "1,q,a",
        "2,q",
        "3,q,a,a",
        "x,q,a",
        "row_id,answer,question",
    ]
    (tmp_path / "raw" / "a.csv").write_text("\n".join(lines))
    files = CorpusFiles("s", str(tmp_path / "raw"), "csv")
    assert [
        (row.question, row.problem)
        for row in collect_streamed_rows(spark, files, tmp_path)
    ] == [
        ("q", None),
        *[(None, "a record with a wrong number of fields")] * 2,
        (None, "a row without row_id"),
        (None, "a header with other fields or line ends than expected"),
    ]
    with pytest.raises(PySparkException, match="wrong number of fields"):
        read_corpus(spark, files).count()


def test_csv_columns_and_line_endings_are_detected_per_file(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "", None]
    raw_dir = tmp_path / "raw"
    expected = [
        ("s", row_id, text, texts[-row_id]) for row_id, text in enumerate(texts)
    ]
    expected += [("s", row_id, "plain", "bare") for row_id in range(1_000, 1_012)]
    column_names = {0: '"odd,\r\nname"', 1: "ROW_ID", 2: '"Question"', 3: " answer "}
    column_orders = list(permutations(column_names))[::8] + [(3, 1, 2)]
    raw_dir.mkdir()
    for part, (column_order, line_end) in enumerate(
        product(column_orders, ["\n", "\r\n", "\r"])
    ):
        lines = [[column_names[index] for index in column_order]]
        for row in expected[part::12]:
            cells = [
                str(value) if value and str(value).isalnum() else quoted(value)
                for value in row
            ]
            lines.append([cells[index] for index in column_order])
        content = "".join(",".join(line) + line_end for line in lines).encode(
            "utf-8-sig"
        )
        file = raw_dir / f"part [{part}] 100%.csv{'.gz' * (part % 2)}"
        file.write_bytes(gzip.compress(content) if part % 2 else content)
        os.utime(file, (0, file.stat().st_mtime - 1 - part * 5 % 12))
    (raw_dir / "blank.csv").write_text("\n")
    files = CorpusFiles("s", str(raw_dir), "csv")
    assert_rows_equal(read_corpus(spark, files), expected)
    assert (
        sorted(row[:4] for row in collect_streamed_rows(spark, files, tmp_path, 6))
        == expected
    )


def test_stream_rejects_records_with_possibly_swapped_columns(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    concatenated_csv = "row_id,question,answer\n1,q,a\nrow_id,answer,question\n2,a,q"
    (tmp_path / "raw" / "a").write_text(concatenated_csv)
    (tmp_path / "raw" / "b").write_text("row_id,question,reply\n3,q,a")
    files = CorpusFiles("s", str(tmp_path / "raw"), "csv")
    assert {
        (row.question, row.problem)
        for row in collect_streamed_rows(spark, files, tmp_path, 2)
    } == {
        ("q", None),
        (None, "a header with other fields or line ends than expected"),
        (None, "a record after a foreign header"),
        (None, "a file without the field answer"),
    }
    with pytest.raises(ValueError, match="no field 'answer' in .*b"):
        read_corpus(spark, files)


def test_rows_are_numbered_in_file_order_across_layouts(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"question,answer\nq1,a1\nq2,a2")
    (tmp_path / "b").write_bytes(b"answer,question\r\na3,q3")
    (tmp_path / "c").write_bytes(b"question,answer\nq4,a4")
    df = read_corpus(spark, CorpusFiles("s", str(tmp_path), "csv", row_id=None))
    assert_rows_equal(df, [("s", n, f"q{n}", f"a{n}") for n in range(1, 5)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_column_names_are_normalized_across_columnar_files(
    spark, table, tmp_path, file_format
):
    for row, schema in (
        ((1, "q", "a"), "row_id bigint, question string, answer string"),
        (("a", "q", 2), "` Answer ` string, Question string, row_id bigint"),
    ):
        table([row], schema).write.save(str(tmp_path), file_format, "append")
    df = read_corpus(spark, CorpusFiles("s", str(tmp_path), file_format))
    assert_rows_equal(df, [("s", 1, "q", "a"), ("s", 2, "q", "a")])


def test_invalid_sources_raise_clear_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'s'"):
        read_corpus(spark, CorpusFiles("s", str(tmp_path / "absent")))
    (tmp_path / "cut.jsonl").write_text('{"question": "private')
    with pytest.raises(PySparkException, match="no JSON object") as exc_info:
        read_corpus(spark, CorpusFiles("s", str(tmp_path))).collect()
    assert "private" not in str(exc_info.value)
    (tmp_path / "no_id.jsonl").write_text('{"question": "q", "answer": "a"}')
    with pytest.raises(PySparkException, match="without row_id"):
        read_corpus(spark, CorpusFiles("s", str(tmp_path / "no_id.jsonl"))).collect()


@pytest.fixture
def awkward_pairs(pairs_of):
    rows = [
        ("s", row_id, text, text[::-1]) for row_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return derive(pairs_of(rows), split="'train'")


def test_csv_round_trips_in_spark_and_python(spark, awkward_pairs, tmp_path):
    with new_run(spark, str(tmp_path)) as run:
        round_trip_df = run.write_csv(awkward_pairs)
    expected = [(text, text[::-1], "s") for text in EDGE_CASE_TEXTS]
    assert_rows_equal(round_trip_df.drop("split"), expected)
    records = []
    for file in tmp_path.glob("run-00000001/csv/split=train/*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["question", "answer", "source"]
        records += map(tuple, rows)
    assert sorted(records) == sorted(expected)


def test_records_round_trip_and_preserve_non_ascii_text(spark, awkward_pairs, tmp_path):
    with new_run(spark, str(tmp_path)) as run:
        run.write_records(to_finetune_records(awkward_pairs, "noon"))
    texts = [f"Question: {text}\nAnswer: {text[::-1]}" for text in EDGE_CASE_TEXTS]
    round_trip_df = read_record_files(spark, str(tmp_path), ["train"])
    assert_rows_equal(round_trip_df.select("row_id", "text"), list(enumerate(texts)))
    assert sorted(record["text"] for record in read_json_lines(tmp_path)) == sorted(
        texts
    )
    assert any(
        "😀".encode() in file.read_bytes() for file in tmp_path.rglob("part-*.json")
    )


def test_rerun_replaces_previous_run_only_on_success(spark, pairs_of, tmp_path):
    def make_records(row_id):
        return to_finetune_records(
            derive(pairs_of([("s", row_id, "q", "a")]), split="'test'"), ""
        )

    def read_current_ids():
        return collect_sorted_rows(
            read_record_files(spark, str(tmp_path), ["test"]), "row_id"
        )

    with new_run(spark, str(tmp_path)) as run:
        run.write_records(make_records(1))
    with pytest.raises(RuntimeError), new_run(spark, str(tmp_path)) as run:
        run.write_records(make_records(2))
        raise RuntimeError
    assert read_current_ids() == [(1,)]
    with new_run(spark, str(tmp_path)) as run:
        run.write_records(make_records(3))
    assert read_current_ids() == [(3,)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "/shared"


def test_policy_config_is_validated(spark, data_dir):
    policy_df = Tables(spark, data_dir).read("policy_texts")
    assert len(SitePolicy.from_table(policy_df).disclaimers) == 3
    with pytest.raises(ValueError, match="helpline"):
        SitePolicy.from_table(policy_df.filter("kind != 'helpline'"))
    with pytest.raises(ValueError, match="more than 10 rows"):
        collect_bounded(policy_df, 10, "The table")
