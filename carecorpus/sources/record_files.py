"""Read fine-tuning records from JSON Lines. Invalid lines are classified and never fail the job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import SPLITS
from carecorpus.frames import with_columns_no_pushdown, derive
from carecorpus.functions.json_lines import parse_single_json_object
from carecorpus.functions.sql import Sql, literal
from carecorpus.functions.text import is_blank
from carecorpus.sources.positions import number_in_file_order, with_file_positions
from carecorpus.sources.sinks import RECORDS_DIR
from carecorpus.storage import resolve_current_output, iter_matching_paths, materialize

# Variant fields preserve the JSON type, whereas a string field would coerce `"text": 7` to "7".
_RECORD_FIELD_TYPES = {
    "text": "variant",
    "source": "variant",
    "timestamp": "variant",
    "metadata": "struct<question_length:variant, answer_length:variant>",
    "row_id": "variant",
}

_STATUS_EXPR = f"""CASE
    WHEN _object IS NULL THEN if({is_blank("line")}, 'blank', 'malformed')
    WHEN schema_of_variant(_object.text) = 'STRING' AND schema_of_variant(_object.source) = 'STRING'
        THEN 'ok'
    ELSE 'incomplete'
END"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the `line` column into a `status` and the record's fields, which are null unless `ok`.

    The status is `blank`, `malformed` (not exactly one strict JSON object), `incomplete` (text or
    source is not a string) or `ok`. Optional fields are null if missing or of the wrong type.
    """
    classified_df = derive(
        with_columns_no_pushdown(lines_df, _object=_parse_json_object("line")),
        status=_STATUS_EXPR,
    )
    return derive(
        classified_df,
        text=_extract_typed_value("_object.text", "STRING"),
        source=_extract_typed_value("_object.source", "STRING"),
        timestamp=_extract_typed_value("_object.timestamp", "STRING"),
        question_length=_length("question_length"),
        answer_length=_length("answer_length"),
        row_id=_extract_typed_value("_object.row_id", "BIGINT"),
    ).drop("line", "_object")


def read_record_files(
    spark: SparkSession,
    folder: str,
    splits: Sequence[str] = SPLITS,
    missing_ok: bool = False,
) -> DataFrame:
    """Parse the given splits of an export, with `line_id` numbering the lines in file order.

    `folder` is either the corpus preparation output folder or contains a `split=<name>` folder or
    `<name>.jsonl` file per split. A missing split raises unless `missing_ok` is set. The parsed
    lines are materialized, so the result is cheap to reuse.
    """
    folder = resolve_current_output(spark, folder, RECORDS_DIR)
    split_dfs = []
    for split in splits:
        paths = list(
            iter_matching_paths(spark, f"{folder}/{{split={split},{split}.jsonl}}")
        )
        if not paths and not missing_ok:
            raise FileNotFoundError(f"No records for split {split!r} in {folder}")
        lines_df = with_file_positions(spark.read.schema("line string").text(paths))
        split_dfs.append(derive(lines_df, split=literal(split)))
    parsed_df = materialize(
        parse_lines(reduce(DataFrame.union, split_dfs)), "record-lines"
    )
    return number_in_file_order(parsed_df, "line_id").drop("_file")


def _parse_json_object(line: Sql) -> Sql:
    """Parse the line into a struct, or return null if it is not exactly one JSON object.

    A single undecodable field, such as an object with a duplicate key, fails the whole parse.
    In that case, fall back to validating the syntax and parsing each field separately.
    """
    record_schema = f"struct<{', '.join(f'{name}:{data_type}' for name, data_type in _RECORD_FIELD_TYPES.items())}>"
    field_exprs = (
        f"from_json({line}, '{name} {data_type}').{name} {name}"
        for name, data_type in _RECORD_FIELD_TYPES.items()
    )
    is_object = f"{parse_single_json_object(line, 'struct<text:string>')} IS NOT NULL"
    fallback_expr = f"if({is_object}, struct({', '.join(field_exprs)}), NULL)"
    return f"coalesce({parse_single_json_object(line, record_schema)}, {fallback_expr})"


def _extract_typed_value(variant: Sql, data_type: str) -> Sql:
    """Return the variant's value if the record is `ok` and the type matches, otherwise null."""
    is_valid = f"status = 'ok' AND schema_of_variant({variant}) = '{data_type}'"
    return f"if({is_valid}, try_cast({variant} AS {data_type}), NULL)"


def _length(field_name: str) -> Sql:
    return f"try_cast({_extract_typed_value(f'_object.metadata.{field_name}', 'BIGINT')} AS INT)"
