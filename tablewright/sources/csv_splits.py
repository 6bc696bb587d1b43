"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark splits text files at line boundaries, but a task cannot tell whether its split starts inside
a quoted field, so the files are scanned twice. The first scan summarizes each split for both
possible start states: whether it ends inside quotes and how many rows start in it. One pass over
these summaries resolves each split's actual start state and first row number. The second scan
joins lines into rows for Spark's CSV parser. Only fragments of rows that cross a split or batch
boundary are shuffled.

A quote is significant only where it opens or closes a field, so one inside an unquoted field, as in
``5" pipe``, does not affect other rows. Blank lines are skipped. A file that ends inside quotes is
rejected after the first scan, as every row after the unclosed quote would end up in one field.
"""

from __future__ import annotations

import codecs
import json
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.functions.text import blank_if_null
from tablewright.sources import filesystem
from tablewright.sources.file_order import InputFiles
from tablewright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize_with_metrics

# Matches a plain-text first line, which a compressed file lacks, and captures its line ending.
HEADER_PATTERN = rb"[^\x00-\x08\n\r]+(\r\n|\r|\n)"

# The character that from_csv treats as a line separator.
PARSER_LINE_END = chr(0xFFFF)

SPLIT_COLUMNS = ("file", "split_start", "split_bytes")
SPLIT_SUMMARY_SCHEMA = "file long, split_start long, split_bytes long, ends array<boolean>, rows array<long>"
FRAGMENT_SCHEMA = (
    "number long, split_start long, batch long, is_whole boolean, text binary"
)

Split = tuple[int, int, int]


@dataclass(frozen=True)
class CsvFormat:
    """An ASCII field delimiter and an encoding, either UTF-8 or a single-byte superset of ASCII.

    In other encodings, a quote or newline byte could be part of a different character.
    """

    delimiter: str = ","
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if not re.fullmatch(r'(?!["\\\r\n])[\x01-\x7f]', self.delimiter):
            raise ValueError(f"cells cannot be parted by {self.delimiter!r}")
        charset = bytes(range(256)).decode(self.encoding, "replace")
        if len(charset) != 256 or not charset.startswith(bytes(range(128)).decode()):
            raise ValueError(
                f"{self.encoding} is neither UTF-8 nor a one-byte extension of ASCII"
            )

    @property
    def is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name.startswith("utf-8")

    @property
    def open_lines(self) -> tuple[str, str]:
        """Regexes for lines that end inside quotes, starting outside and inside respectively."""
        sep = rf"\x{ord(self.delimiter):02x}"
        quoted = '(?:[^"]|"")*'
        unquoted = f'(?:[^"{sep}][^{sep}]*)?'
        unclosed = f'(?:(?:"{quoted}")?{unquoted}{sep})*"{quoted}'
        return f"^{unclosed}$", f'^{quoted}(?:"{unquoted}{sep}{unclosed})?$'

    def in_utf8(self, values: pa.Array) -> pa.Array:
        """Transcode binary values to valid UTF-8, replacing undecodable bytes with U+FFFD."""
        if self.is_utf8:
            with suppress(pa.ArrowInvalid):
                return values.cast(pa.string()).cast(pa.binary())
        decoded = (
            value.decode(self.encoding, "replace") for value in values.to_pylist()
        )
        return pa.array([text.encode() for text in decoded], pa.binary())


class SplitStartState(NamedTuple):
    """The quote state and row offsets at the start of a split.

    ``file_rows`` counts the preceding rows in the same file, including the header.
    ``earlier_rows`` counts the rows in the ``earlier_files``, excluding their headers.
    """

    is_quoted: bool
    file_rows: int
    earlier_files: int
    earlier_rows: int


class SplitStartStates:
    """A ``SplitStartState`` lookup, packed into 56 bytes per split because it is broadcast."""

    def __init__(self, split_states: list[tuple[int, ...]]):
        self._rows = np.array(sorted(split_states), np.int64)

    def __getitem__(self, split: Split) -> SplitStartState:
        index = (
            bisect_right(
                self._rows, split, key=lambda row: tuple(row[: len(SPLIT_COLUMNS)])
            )
            - 1
        )
        *stored_split, is_quoted, file_rows, earlier_files, earlier_rows = self._rows[
            index
        ].tolist()
        if tuple(stored_split) != split:
            raise KeyError(
                f"the files were not split at {split} when they were first read"
            )
        return SplitStartState(bool(is_quoted), file_rows, earlier_files, earlier_rows)


def read_first_line(files: InputFiles) -> bytes:
    """Return the first file's first line with its line ending, or empty bytes if none is found."""
    spark = files.listing.sparkSession
    header = files.first_uri and re.match(
        HEADER_PATTERN, filesystem.read_head(spark, files.first_uri)
    )
    return header[0] if header else b""


def detect_line_ending(files: InputFiles) -> str:
    """Detect the line ending from the first line, defaulting to a line feed."""
    line = read_first_line(files)
    return line[len(line.rstrip(b"\r\n")) :].decode() or "\n"


def _lines(files: InputFiles, line_end: str) -> DataFrame:
    """Read each line as binary ``text``, along with its ``SPLIT_COLUMNS``."""
    text_df = files.pinned_session().read.text(files.path, lineSep=line_end)
    return text_df.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_bytes"),
        F.col("value").cast("binary").alias("text"),
    )


def _group_by_split(
    batches: tasks.Batches,
) -> Iterator[tuple[Split, Iterator[pa.RecordBatch]]]:
    """Yield each split with an iterator over its batches of lines."""

    def slice_by_split() -> Iterator[tuple[Split, pa.RecordBatch]]:
        for batch in filter(len, batches):
            split_keys = np.column_stack(
                [batch[name].to_numpy() for name in SPLIT_COLUMNS]
            )
            starts = np.flatnonzero(
                np.append(True, (split_keys[1:] != split_keys[:-1]).any(axis=1))
            )
            for start, end in pairwise([*starts, len(batch)]):
                yield tuple(split_keys[start].tolist()), batch[start:end]

    for split, group in groupby(slice_by_split(), lambda item: item[0]):
        yield split, (lines for _, lines in group)


def _classify_lines(lines: pa.Array, csv_format: CsvFormat) -> list[np.ndarray]:
    """Return masks for lines that end inside quotes (one per start state) and for blank lines."""
    patterns = (*csv_format.open_lines, r"^\r?$")
    matches = (pc.match_substring_regex(lines, pattern) for pattern in patterns)
    return [match.to_numpy(zero_copy_only=False) for match in matches]


def _trace_quote_state(
    line_masks: list[np.ndarray], is_quoted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state before each line and after the last, plus a mask of row starts.

    A line with the same end state for both start states resets the state. Any other line preserves
    or toggles it.
    """
    from_outside, from_inside, is_blank = line_masks
    end_states = np.append(is_quoted, from_outside)
    toggle_parity = np.logical_xor.accumulate(
        np.append(False, from_outside & ~from_inside)
    )
    is_reset = np.append(True, from_outside == from_inside)
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    states = end_states[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity
    return states, ~states[:-1] & ~is_blank


def _summarize_splits(
    csv_format: CsvFormat, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield each split's final quote state and number of row starts, for both start states."""
    for split, split_batches in _group_by_split(batches):
        end_states, row_counts = [False, True], [0, 0]
        for line_masks in (
            _classify_lines(lines["text"], csv_format) for lines in split_batches
        ):
            for start_state in (0, 1):
                states, is_row_start = _trace_quote_state(
                    line_masks, end_states[start_state]
                )
                end_states[start_state] = bool(states[-1])
                row_counts[start_state] += int(is_row_start.sum())
        yield [[value] for value in (*split, end_states, row_counts)]


def _resolve_start_states(
    files: InputFiles, lines_df: DataFrame, csv_format: CsvFormat
) -> SplitStartStates:
    """Resolve each split's start state by chaining the split summaries in file order.

    The collected summaries take less memory than Spark's own list of splits.
    """
    summaries = tasks.map_partitions(
        lines_df, partial(_summarize_splits, csv_format), SPLIT_SUMMARY_SCHEMA
    ).collect()
    file_names = dict(files.listing.select(F.xxhash64("uri"), "name").collect())
    summaries.sort(key=lambda summary: (file_names[summary.file], summary.split_start))
    split_states, earlier_rows = [], 0
    for earlier_files, (file_id, file_summaries) in enumerate(
        groupby(summaries, lambda summary: summary.file)
    ):
        is_quoted, file_rows = False, 0
        for *split, end_states, row_counts in file_summaries:
            split_states.append(
                (
                    *split,
                    *SplitStartState(is_quoted, file_rows, earlier_files, earlier_rows),
                )
            )
            is_quoted, file_rows = (
                end_states[is_quoted],
                file_rows + row_counts[is_quoted],
            )
        if is_quoted:
            raise ValueError(
                f"a quote in row {file_rows - 1} of {file_names[file_id]} is never closed"
            )
        earlier_rows += max(file_rows - 1, 0)
    return SplitStartStates(split_states)


def _build_row_fragments(
    openings: Broadcast, csv_format: CsvFormat, line_end: str, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Join each batch's lines into numbered row fragments. Headers get negative row numbers."""
    for split, split_batches in _group_by_split(batches):
        is_quoted, file_rows, earlier_files, earlier_rows = openings.value[split]
        for batch_index, lines in enumerate(split_batches):
            states, is_row_start = _trace_quote_state(
                _classify_lines(lines["text"], csv_format), is_quoted
            )
            row_indices = file_rows + np.cumsum(is_row_start) - 1
            row_numbers = np.where(
                row_indices > 0, earlier_rows + row_indices, -1 - earlier_files
            )
            fragment_starts = np.flatnonzero(np.append(True, ~states[1:-1]))
            offsets = np.append(fragment_starts, len(lines)).astype(np.int32)
            grouped_lines = pa.ListArray.from_arrays(offsets, lines["text"])
            fragments = csv_format.in_utf8(
                pc.binary_join(grouped_lines, line_end.encode())
            )
            is_whole = ~states[fragment_starts] & ~states[offsets[1:]]
            is_row = states[fragment_starts] | is_row_start[fragment_starts]
            sort_keys = (
                np.full(is_row.sum(), value) for value in (split[1], batch_index)
            )
            yield row_numbers[fragment_starts][is_row], *sort_keys, is_whole[
                is_row
            ], fragments.filter(is_row)
            is_quoted = states[-1]
            file_rows = row_indices[-1] + 1


def _parse_fragments(
    pieces: DataFrame, width: int, dialect: dict, spark: SparkSession
) -> tuple[DataFrame, int, set[tuple]]:
    """Parse complete rows into ``cells``, leaving incomplete fragments as ``text``.

    Return the materialized DataFrame, the incomplete fragment count, and the min and max headers.
    """
    text = F.col("text").cast("string")
    placeholder = F.lit(uuid4().hex)
    row_text = F.substring(
        "text", 1, F.length("text") - text.endswith("\r").cast("int")
    ).cast("string")
    fields = [f"cell_{index}" for index in range(width)]
    schema = ", ".join(f"{field} string" for field in fields)
    cells = F.from_csv(
        F.replace(row_text, F.lit(PARSER_LINE_END), placeholder), schema, dialect
    )

    def restore_parser_line_end(field: str) -> Column:
        return F.replace(f"cells.{field}", placeholder, F.lit(PARSER_LINE_END)).alias(
            field
        )

    is_whole = F.col("is_whole")
    parsed_df = pieces.withColumn(
        "cells", F.explode(F.array(F.when(is_whole, cells)))
    ).withColumns(
        {
            "cells": F.struct(*map(restore_parser_line_end, fields)),
            "text": F.when(~is_whole, F.col("text")),
        }
    )
    column_names = F.array(
        *(F.lower(blank_if_null(f"cells.{field}")) for field in fields)
    )
    header = F.when(is_whole & (F.col("number") < 0), F.to_json(column_names))
    materialized_df, metrics = materialize_with_metrics(
        parsed_df,
        spark,
        HIGH_COMPRESSION_CODEC,
        parts=F.count("text"),
        least=F.min(header),
        greatest=F.max(header),
    )
    headers = {
        tuple(json.loads(metrics[bound]))
        for bound in ("least", "greatest")
        if metrics[bound]
    }
    return materialized_df, metrics["parts"], headers


def _merge_fragments(pieces: DataFrame, line_end: str) -> DataFrame:
    """Reassemble the rows that span multiple fragments."""
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split_start", "batch", "text"))
    )["text"]
    text = F.array_join(sorted_fragments.cast("array<string>"), line_end).alias("text")
    return (
        pieces.filter("NOT is_whole")
        .groupBy("number")
        .agg(text, F.lit(True).alias("is_whole"))
    )


def read_rows(
    files: InputFiles,
    column_names: Sequence[str],
    csv_format: CsvFormat,
    dialect: dict,
    is_declared: bool,
) -> DataFrame:
    """Return each row's 1-based ``number`` in file order and its ``cells`` as a struct of strings.

    All files must share the same header, which must match ``column_names`` if ``is_declared`` is
    set. Empty fields and fields missing from short rows are null.
    """
    spark = files.listing.sparkSession
    line_end = detect_line_ending(files)[-1]
    lines_df = _lines(files, line_end)
    start_states = spark.sparkContext.broadcast(
        _resolve_start_states(files, lines_df, csv_format)
    )
    build_fragments = partial(_build_row_fragments, start_states, csv_format, line_end)
    dialect = dialect | {"sep": csv_format.delimiter}
    parse = partial(
        _parse_fragments, width=len(column_names), dialect=dialect, spark=spark
    )

    fragments_df, incomplete_count, headers = parse(
        tasks.map_partitions(lines_df, build_fragments, FRAGMENT_SCHEMA)
    )
    rows_df = fragments_df.filter("is_whole").select("number", "cells")
    if incomplete_count:
        merged_df, _, merged_headers = parse(_merge_fragments(fragments_df, line_end))
        rows_df = rows_df.union(merged_df.select("number", "cells"))
        headers = headers | merged_headers
    if is_declared:
        headers.add(tuple(name.lower() for name in column_names))
    if len(headers) > 1:
        raise ValueError(
            f"a header in {files.path} differs: {' and '.join(map(str, headers))}"
        )
    return rows_df.filter("number > 0")
