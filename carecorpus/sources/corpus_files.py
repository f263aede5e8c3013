"""Read raw question/answer datasets from JSON Lines, CSV, Parquet or ORC, in batch or streaming.

Fields are resolved by name per file, so a dataset's files may differ in column order, line endings,
and the case and surrounding whitespace of field names. A stream emits only the paths of new files.
These go through the same decoder as a batch read, so both modes produce the same rows.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from carecorpus.constants import COUNSELLING_SOURCE, MEDICAL_SOURCE, TEXT_FIELDS
from carecorpus.frames import (
    aggregate,
    with_columns_no_pushdown,
    derive,
    create_local_df,
)
from carecorpus.functions.json_lines import parse_single_json_object
from carecorpus.functions.sql import Sql, identifier, literal
from carecorpus.functions.text import is_blank, strip
from carecorpus.operators.cleaning import union_sources
from carecorpus.sources.csv_blocks import read_in_blocks, with_record_positions
from carecorpus.sources.csv_layouts import CsvLayout, group_files_by_layout
from carecorpus.sources.positions import number_in_file_order, with_file_positions
from carecorpus.sources.sinks import CSV_READ_OPTIONS
from carecorpus.storage import (
    FILE_SCHEMA,
    list_data_files,
    iter_matching_paths,
    escape_glob,
)

log = logging.getLogger(__name__)

FORMATS = ("json", "csv", "parquet", "orc")

_MAX_FIELD_NAME_LENGTH = 200
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_HEADER_MISMATCH_ERROR = "'a header with other fields or line ends than expected'"


@dataclass(frozen=True)
class CorpusFiles:
    """A dataset's location and field names. Names ignore case and surrounding whitespace.

    `row_id` names a field that is unique within the dataset. If None, batch reads number the rows
    in file order, at the cost of one extra scan.

    With `split_csv`, batch reads split each CSV file across tasks, at the cost of two extra scans.
    Use it for a few very large files; their quoting must follow RFC 4180.
    """

    source: str
    path: str
    format: str = "json"
    question: str = "question"
    answer: str = "answer"
    row_id: str | None = "row_id"
    split_csv: bool = False

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown format {self.format!r}; expected one of {FORMATS}"
            )

    def wanted(self) -> dict[str, str]:
        """Map each standard column to read to its trimmed, lowercased source field name."""
        names = {
            "row_id": self.row_id,
            "question": self.question,
            "answer": self.answer,
        }
        return {column: name.strip().lower() for column, name in names.items() if name}


def build_standard_sources(
    counselling_path: str,
    medical_path: str,
    file_format: str,
    row_id: str | None = "row_id",
    split_csv: bool = False,
) -> list[CorpusFiles]:
    """Configure the counselling source (text fields `input` and `output`) and medical source."""
    read_args = row_id, split_csv
    return [
        CorpusFiles(
            COUNSELLING_SOURCE,
            counselling_path,
            file_format,
            "input",
            "output",
            *read_args,
        ),
        CorpusFiles(
            MEDICAL_SOURCE, medical_path, file_format, "question", "answer", *read_args
        ),
    ]


def read_corpus(spark: SparkSession, dataset: CorpusFiles) -> DataFrame:
    """One dataset as `(source, row_id, question, answer)`.

    A CSV file that lacks a field is refused at once. A Parquet or ORC file that lacks one, or a
    broken row, fails the job that reads it. In a JSON line, a field that is left out is null.
    """
    # Omit the row from the error message because it has not been de-identified yet.
    error_expr = (
        f"raise_error(concat({literal(f'Source {dataset.source} holds ')}, problem))"
    )
    df = _build_strict_decoder(spark, dataset).rows()
    return df.filter(f"if(problem IS NULL, true, {error_expr})").drop("file", "problem")


def read_sources(spark: SparkSession, datasets: Sequence[CorpusFiles]) -> DataFrame:
    """Read and union several datasets, tagging each row with its source."""
    return union_sources([read_corpus(spark, dataset) for dataset in datasets])


def stream_source_files(
    spark: SparkSession, datasets: Sequence[CorpusFiles], files_per_batch: int
) -> DataFrame:
    """Stream the paths of new dataset files. Read each micro-batch with `read_file_batch`."""
    if not all(dataset.row_id for dataset in datasets):
        raise ValueError("A stream's rows need ids of their own")

    def stream_paths(index: int, dataset: CorpusFiles) -> DataFrame:
        reader = spark.readStream.schema(FILE_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.load(dataset.path, "binaryFile").selectExpr(
            f"{index} AS dataset", "path"
        )

    return union_sources([stream_paths(*entry) for entry in enumerate(datasets)])


def read_file_batch(
    batch_df: DataFrame,
    datasets: Sequence[CorpusFiles],
    persist: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a micro-batch's files, adding `file`. Invalid rows have null data and a `problem`.

    All rows of a file with a missing field are invalid, as are rows after a mismatched header.
    If `persist` caches the decoded rows, the header check and all consumers share a single parse.
    """
    paths_by_dataset = defaultdict(list)
    # Deduplicate because Spark repeats a batch's files if their names contain brackets.
    for index, path in batch_df.distinct().collect():
        paths_by_dataset[index].append(escape_glob(path))

    def decode(index: int, paths: list[str]) -> DataFrame:
        decoder = _Decoder(
            batch_df.sparkSession, datasets[index], paths, is_strict=False
        )
        return derive(decoder.rows(), _dataset=literal(index))

    decoded_df = union_sources(
        [decode(*entry) for entry in (paths_by_dataset or {0: []}).items()]
    )
    df = persist(derive(decoded_df, _serial="monotonically_increasing_id()"))
    if any(datasets[index].format == "csv" for index in paths_by_dataset):
        df = _flag_rows_after_header_mismatch(df)
    return df.drop("_dataset", "_serial")


def log_row_counts(
    spark: SparkSession, datasets: Sequence[CorpusFiles]
) -> dict[str, int]:
    """Log and return the row count of each dataset."""
    row_counts = {}
    for dataset in datasets:
        row_counts[dataset.source] = _build_strict_decoder(spark, dataset).count()
        log.info(
            "Loaded %d rows of source %s", row_counts[dataset.source], dataset.source
        )
    return row_counts


def _build_strict_decoder(spark: SparkSession, dataset: CorpusFiles) -> "_Decoder":
    if not any(iter_matching_paths(spark, dataset.path)):
        raise FileNotFoundError(
            f"No files for source {dataset.source!r} at {dataset.path}"
        )
    return _Decoder(spark, dataset, [dataset.path], is_strict=True)


@dataclass(frozen=True)
class _Decoder:
    """Decodes a subset of a dataset's files. Strict mode is for reads that fail fast."""

    spark: SparkSession
    files: CorpusFiles
    patterns: list[str]
    is_strict: bool

    def rows(self) -> DataFrame:
        dataset, fields_df = self.files, self._fields()
        if dataset.row_id is None:
            fields_df = number_in_file_order(fields_df, "row_id")
        row_id = "try_cast(row_id AS bigint)"
        missing_id_error = literal(f"a row without {dataset.row_id}")
        error_expr = f"coalesce(problem, nvl2({row_id}, NULL, {missing_id_error}))"
        column_exprs = {"row_id": row_id, "question": "question", "answer": "answer"}
        return fields_df.selectExpr(
            f"{literal(dataset.source)} AS source",
            *(
                f"nvl2({error_expr}, NULL, {expr}) AS {name}"
                for name, expr in column_exprs.items()
            ),
            "_file AS file",
            f"{error_expr} AS problem",
        )

    def count(self) -> int:
        return (
            self._json_lines() if self.files.format == "json" else self._fields()
        ).count()

    def _fields(self) -> DataFrame:
        readers = {"json": self._json_fields, "csv": self._csv_fields}
        return readers.get(self.files.format, self._typed_fields)()

    def _json_lines(self) -> DataFrame:
        return self._located(
            self.spark.read.text(self.patterns).filter(f"NOT {is_blank('value')}")
        )

    def _json_fields(self) -> DataFrame:
        """Parse each line as a string map, so field names can vary in case and whitespace."""

        def extract_field(name: str) -> Sql:
            key_matches = f"lower({strip('key')}) = {literal(name)}"
            return f"get(map_values(map_filter(_object, (key, content) -> {key_matches})), 0)"

        parse_expr = parse_single_json_object("value", "map<string, string>")
        return with_columns_no_pushdown(
            with_columns_no_pushdown(self._json_lines(), _object=parse_expr).drop(
                "value"
            ),
            **{
                column: extract_field(name)
                for column, name in self.files.wanted().items()
            },
            problem="nvl2(_object, NULL, 'a line that is no JSON object')",
        )

    def _csv_fields(self) -> DataFrame:
        empty_groups = {CsvLayout(tuple(self.files.wanted().values()), "\n"): []}
        groups = group_files_by_layout(self.spark, self.patterns) or empty_groups
        return union_sources([self._csv_group(*group) for group in groups.items()])

    def _csv_group(self, layout: CsvLayout, paths: list[str]) -> DataFrame:
        """Read CSV files of one layout, with headers as rows to detect concatenated files."""
        cells = [f"_{index}" for index in range(len(layout.names))]
        read = _read_whole_files
        add_positions = self._located
        if self.files.split_csv and self.is_strict and paths:
            read = read_in_blocks
            add_positions = with_record_positions
        raw_df = read(self.spark, paths, layout.line_end, cells)

        field_map = self.files.wanted()
        trimmed_cell = strip(f"replace(cell, '{_BYTE_ORDER_MARK}')")
        name_expr = f"if(octet_length(cell) > {_MAX_FIELD_NAME_LENGTH}, '', lower({trimmed_cell}))"
        header_expr = (
            f"transform(array({', '.join(cells)}), cell -> coalesce({name_expr}, ''))"
        )
        line_end_matches = rf"endswith({cells[-1]}, '\r') IS NOT TRUE"
        records_df = raw_df.filter(
            f"NOT ({header_expr} = {literal(layout.names)} AND {line_end_matches})"
        )
        error_expr = f"""coalesce({self._lack(layout.names, paths)}, CASE
            WHEN size(array_except({literal(field_map.values())}, {header_expr})) = 0
                THEN {_HEADER_MISMATCH_ERROR}
            WHEN _corrupt IS NOT NULL THEN 'a record with a wrong number of fields'
        END)"""
        cell_by_name = dict(zip(layout.names[::-1], cells[::-1]))
        column_exprs = {
            column: cell_by_name.get(name, "string(NULL)")
            for column, name in field_map.items()
        }
        mapped_df = with_columns_no_pushdown(
            add_positions(records_df), **column_exprs, problem=error_expr
        )
        return mapped_df.drop(*cells, "_corrupt")

    def _typed_fields(self) -> DataFrame:
        """Read Parquet or ORC with an explicit schema, inferring only the column name variants.

        Text columns default to a unique sentinel, which distinguishes a missing column from a null.
        """
        field_map = self.files.wanted()
        file_format = self.files.format
        file_columns = list(field_map.values())
        if list_data_files(self.spark, self.patterns).first():
            file_columns = self.spark.read.load(
                self.patterns, file_format, mergeSchema=True
            ).columns
        error_expr = self._lack(
            [name.strip().lower() for name in file_columns], self.patterns
        )
        name_variants = {
            column: [col for col in file_columns if col.strip().lower() == name]
            or [column]
            for column, name in field_map.items()
        }
        sentinel = literal(uuid.uuid4().hex)
        schema = StructType()
        column_exprs = {}
        for column, names in name_variants.items():
            cells = list(map(identifier, names))
            if column == "row_id":
                data_type, metadata = LongType(), None
            else:
                data_type = StringType()
                metadata = {"EXISTS_DEFAULT": sentinel}
                is_missing = " AND ".join(f"{cell} <=> {sentinel}" for cell in cells)
                error_expr = f"coalesce({error_expr}, if({is_missing}, {_missing_field_error(field_map[column])}, NULL))"
                cells = [f"nullif({cell}, {sentinel})" for cell in cells]
            for name in names:
                schema.add(name, data_type, metadata=metadata)
            column_exprs[column] = f"coalesce({', '.join(cells)})"
        raw_df = self.spark.read.schema(schema).load(self.patterns, file_format)
        return self._located(raw_df).selectExpr(
            f"* EXCEPT ({', '.join(map(identifier, schema.names))})",
            *(f"{expr} AS {column}" for column, expr in column_exprs.items()),
            f"{error_expr} AS problem",
        )

    def _lack(self, field_names: Sequence[str], paths: Sequence[str]) -> Sql:
        """Return the error for the first missing field, or SQL null. Strict mode raises it."""
        missing_field = next(
            (name for name in self.files.wanted().values() if name not in field_names),
            None,
        )
        if missing_field and self.is_strict:
            raise ValueError(
                f"Source {self.files.source!r} has no field {missing_field!r} in {paths[0]}"
            )
        return _missing_field_error(missing_field) if missing_field else "string(NULL)"

    def _located(self, raw_df: DataFrame) -> DataFrame:
        if self.files.row_id is None:
            return with_file_positions(raw_df)
        return raw_df.selectExpr("*", "_metadata.file_path AS _file")


def _read_whole_files(
    spark: SparkSession, paths: list[str], line_end: str, cells: Sequence[str]
) -> DataFrame:
    reader = spark.read.schema(
        ", ".join(f"{cell} string" for cell in [*cells, "_corrupt"])
    )
    options = CSV_READ_OPTIONS | {"header": "false", "lineSep": line_end}
    return reader.options(**options, columnNameOfCorruptRecord="_corrupt").csv(paths)


def _missing_field_error(field: str) -> Sql:
    return literal(f"a file without the field {field}")


def _flag_rows_after_header_mismatch(df: DataFrame) -> DataFrame:
    """Mark rows after a mismatched header as invalid, since their column order may differ."""
    file_key = ["_dataset", "file"]
    mismatches_df = df.filter(f"problem = {_HEADER_MISMATCH_ERROR}")
    first_mismatch_df = aggregate(mismatches_df, file_key, _foreign="min(_serial)")
    # Safe to collect: at most one row per file in the batch, and usually none.
    if not (mismatch_rows := first_mismatch_df.collect()):
        return df
    lookup_df = F.broadcast(
        create_local_df(df.sparkSession, mismatch_rows, first_mismatch_df.schema)
    )
    return derive(
        df.join(lookup_df, file_key, "left"),
        **{
            name: f"if(_serial > _foreign, NULL, {name})"
            for name in ("row_id", *TEXT_FIELDS)
        },
        problem="if(_serial > _foreign, 'a record after a foreign header', problem)",
    ).select(df.columns)
