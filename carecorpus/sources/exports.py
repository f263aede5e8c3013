"""Publish a corpus export to stable paths and read the current export."""

import re

from pyspark.sql import DataFrame, SparkSession

from carecorpus import storage
from carecorpus.constants import SPLITS
from carecorpus.frames import derive
from carecorpus.functions.sql import literal
from carecorpus.functions.templates import RECORD_TEMPLATE
from carecorpus.sources.sinks import CSV_DIR, RECORDS_DIR, Run

EXPORT_FOLDERS = {"csv": CSV_DIR, "jsonl": RECORDS_DIR}

_RUN_MARKER_FILE = "_RUN"


def publish_export(run: Run, output: str) -> None:
    """Move a run's export to `current` in the output folder, for tools that need a stable path.

    The export contains `records/split=<name>` and `csv/split=<name>`, even for empty splits.
    The previous export is moved back to the run that wrote it, so nothing is deleted or mixed.
    The path does not exist between the two moves; object stores implement a move by copying files.
    """
    spark = run.spark
    export_dir = run.path(storage.EXPORT_DIR)
    current_dir = f"{output}/{storage.CURRENT_DIR}"
    for folder in EXPORT_FOLDERS.values():
        for split in SPLITS:
            storage.make_folder(spark, f"{export_dir}/{folder}/split={split}")
    storage.read_or_create_file(
        spark, f"{export_dir}/{_RUN_MARKER_FILE}", run.folder.rpartition("/")[2]
    )
    if storage.exists(spark, current_dir):
        marker_path = f"{current_dir}/{_RUN_MARKER_FILE}"
        previous_run = (
            storage.read_text(spark, marker_path)
            if storage.exists(spark, marker_path)
            else ""
        )
        if not re.fullmatch(r"run-\d+", previous_run):
            raise FileExistsError(
                f"{current_dir} exists, and no earlier release published it"
            )
        storage.move_folder(
            spark, current_dir, f"{output}/{previous_run}/{storage.EXPORT_DIR}"
        )
    storage.move_folder(spark, export_dir, current_dir)


def read_export(
    spark: SparkSession, output: str, file_format: str, split: str | None = None
) -> DataFrame:
    """Read `(split, source, question, answer)` from the latest completed run's `csv` or `jsonl`.

    Superseded and incomplete runs are never read. Questions and answers are extracted by their
    stored lengths, so template markers inside the text do not affect parsing.
    """
    if file_format not in EXPORT_FOLDERS or split not in (None, *SPLITS):
        raise ValueError(
            f"Formats are {tuple(EXPORT_FOLDERS)}, and splits are {SPLITS}"
        )
    folder = storage.resolve_current_output(spark, output, EXPORT_FOLDERS[file_format])
    if folder == output or not storage.exists(spark, folder):
        raise FileNotFoundError(f"{output} holds no finished {file_format} export")
    run = Run(spark, folder.rpartition("/")[0])
    pairs_df = (
        run.read_csv()
        if file_format == "csv"
        else _extract_question_and_answer(run.read_records())
    )
    pairs_df = pairs_df.select("split", "source", "question", "answer")
    return pairs_df.filter(f"split = {literal(split)}") if split else pairs_df


def _extract_question_and_answer(records_df: DataFrame) -> DataFrame:
    question_start = RECORD_TEMPLATE.index("{question}") + 1
    return derive(
        records_df,
        question=f"substr(text, {question_start}, metadata.question_length)",
        answer="right(text, metadata.answer_length)",
    )
