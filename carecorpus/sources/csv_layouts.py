"""Detect each CSV file's column order and line ending from its header."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

from carecorpus.storage import list_data_files, make_file_head_reader, escape_glob

MAX_HEADER_BYTES = 2**16

_MAX_PARALLEL_READS = 32
# The header ends at the first line break outside quotes. Leading blank lines are skipped.
_HEADER_PATTERN = re.compile(r'[\r\n]*((?:"[^"]*"|[^\r\n])*+)(\r\n|\r|\n|)')


class CsvLayout(NamedTuple):
    """A CSV file's trimmed, lowercased field names and its line ending."""

    names: tuple[str, ...]
    line_end: str


def group_files_by_layout(
    spark: SparkSession, patterns: Sequence[str]
) -> dict[CsvLayout, list[str]]:
    """Group the files matching the paths or globs by layout, so each group needs only one scan.

    Fetches only the first bytes of each file, which Spark readers cannot do. Skips blank files.
    """
    read_head = make_file_head_reader(spark, MAX_HEADER_BYTES)
    paths = sorted(
        file.path for file in list_data_files(spark, patterns).select("path").collect()
    )
    groups = defaultdict(list)
    with ThreadPoolExecutor(_MAX_PARALLEL_READS) as pool:
        for path, layout in zip(
            paths, pool.map(lambda path: _parse_layout(read_head(path)), paths)
        ):
            if layout.names:
                groups[layout].append(escape_glob(path))
    return groups


def _parse_layout(head_bytes: bytes) -> CsvLayout:
    header, line_end = _HEADER_PATTERN.match(
        head_bytes.decode("utf-8-sig", errors="replace")
    ).groups()
    names = next(csv.reader(io.StringIO(header, newline="")), ())
    return CsvLayout(tuple(name.strip().lower() for name in names), line_end or "\n")
