"""Extract the children of the root element from XML documents of any size, in parallel.

A task does not know its split's nesting depth, or whether the split starts inside a comment, CDATA
section or processing instruction. Extraction therefore has three phases. First, each split is
summarized as a transition for every possible initial lexer state. One pass over a document's
summaries then resolves each split's actual state and depth. Finally, each split is scanned for the
records that start in it.

Depth is unreliable in a document with unbalanced tags, such as after a truncated record. In that
case records are identified by tag name, and an unclosed record ends where the next one starts. An
unterminated section is treated as text. A malformed record therefore does not affect the others.
With ``at_any_depth``, records are also identified by tag name and the content between them is
skipped. In that mode, the summaries also track the namespace bindings at the start of each split.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import astuple
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.operators.constraints import any_of
from tablewright.operators.joins import union_all
from tablewright.sources import binary_files
from tablewright.sources.file_order import InputFiles
from tablewright.sources.scratch import materialize_with_metrics, scratch_folder
from tablewright.sources.xml_declarations import ENTITY_REFERENCE
from tablewright.sources.xml_markup import (
    BINDINGS_SCHEMA,
    COMPRESSED_SUFFIXES,
    SECTION_DELIMITERS,
    STATES,
    TAG,
    Binding,
    Document,
    StateTransition,
    get_bindings_in_scope,
)

BLOCK_BYTES = 2**20
# Block and split sizes are multiples of the widest code unit.
UNIT_BYTES = 4

SPLIT_SCHEMA = """split struct<name: string, uri: string, received_at: timestamp_ntz, start: long,
    end: long, last_closers: map<string, long>>"""
SPLIT_SUMMARY_SCHEMA = f"""{SPLIT_SCHEMA}, effects array<struct<state: string, opened_at: long, change: long,
    lowest: long, record_tags: long, strays: long, unclosed: array<long>, bindings: {BINDINGS_SCHEMA}>>"""
SPLIT_PLAN_SCHEMA = f"""{SPLIT_SCHEMA}, is_xml boolean, opening struct<state: string, by_depth: boolean, depth: long,
    unclosed: array<long>, bindings: {BINDINGS_SCHEMA}>"""
RECORD_SCHEMA = "name string, start long, received_at timestamp_ntz, record_xml string"

# Matches a section that is closed before its opening delimiter appears again.
COMPLETE_SECTION_PATTERN = re.compile(
    "|".join(
        f"{re.escape(opener)}(?:(?!{re.escape(opener)}).)*?{re.escape(closer)}"
        for opener, closer in SECTION_DELIMITERS.items()
    ).encode(),
    re.DOTALL,
)

DocumentOpener = Callable[[str], Document]


class SplitStartContext(NamedTuple):
    """The resolved ``state``, ``depth`` and ``bindings`` at the start of a split.

    If ``by_depth`` is false, only record tags count towards the depth, excluding those whose
    indices are in ``unclosed``.
    """

    state: str
    by_depth: bool
    depth: int
    unclosed: list[int]
    bindings: list[Binding]


def _summarize_split(
    open_document: DocumentOpener, at_any_depth: bool, split: dict
) -> tuple:
    """Return the split with its transition for each initial state, or with None if not XML."""
    document = open_document(split["uri"])
    last_closers = dict(split["last_closers"])
    if document.root is None:
        return split, None
    transitions = [
        StateTransition(state) for state in (STATES if split["start"] else STATES[:1])
    ]
    for offset, data in document.body(split["start"]):
        if offset >= split["end"] and not document.is_serial:
            break
        # Transitions that have converged on the same state share a single scan of the block.
        transitions_by_state = defaultdict(list)
        for transition in transitions:
            transitions_by_state[transition.state].append(transition)
        for state, group in transitions_by_state.items():
            markup = document.markup(offset, data, state, last_closers)
            record_deltas = markup.steps[markup.matching(document.record_tags)].tolist()
            for transition in group:
                transition.extend(offset, markup, record_deltas)
                if at_any_depth:
                    (transition.bindings,) = markup.bindings_at([], transition.bindings)
    return split, [astuple(transition) for transition in transitions]


def _plan_document_splits(
    summaries: list[tuple[dict, list[dict] | None]], at_any_depth: bool
) -> Iterator[tuple]:
    """Yield a ``SPLIT_PLAN_SCHEMA`` row per split. XML splits with no ``opening`` need a rescan."""
    if summaries[0][1] is None:
        yield summaries[0][0], False, None
        return
    state = ""
    depth = 0
    opened_at = None
    stays_in_root = True
    unclosed = []
    start_contexts = []
    bindings = []
    for split_index, (_, transitions) in enumerate(summaries):
        transition = StateTransition(**transitions[STATES.index(state)])
        start_contexts.append((state, depth, len(unclosed), bindings))
        min_depth = min(transition.lowest or 0, transition.change)
        bindings = (
            get_bindings_in_scope(bindings, min_depth, transition.change)
            + transition.bindings
        )
        stays_in_root &= transition.lowest is None or depth + transition.lowest >= 0
        del unclosed[max(len(unclosed) - transition.strays, 0) :]
        unclosed += [(split_index, tag_index) for tag_index in transition.unclosed]
        state = transition.state
        depth = depth + transition.change
        opened_at = opened_at if transition.opened_at is None else transition.opened_at

    by_depth = stays_in_root and depth == -1 and not at_any_depth
    truncated_by_split = defaultdict(list)
    truncated_count = 0
    for split_index, tag_index in [] if by_depth else unclosed:
        truncated_by_split[split_index].append(tag_index)
    for split_index, (split, _) in enumerate(summaries):
        start_state, depth, open_record_count, bindings = start_contexts[split_index]
        if state:
            yield split | {
                "last_closers": [*split["last_closers"], (state, opened_at)]
            }, True, None
        else:
            depth = depth if by_depth else open_record_count - truncated_count
            yield split, True, tuple(
                SplitStartContext(
                    start_state,
                    by_depth,
                    depth,
                    truncated_by_split[split_index],
                    bindings,
                )
            )
            truncated_count += len(truncated_by_split[split_index])


def _plan_partition_splits(
    at_any_depth: bool, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    summaries = (summary for batch in batches for summary in tasks.iter_rows(batch))
    for _, document_summaries in groupby(summaries, lambda summary: summary[0]["uri"]):
        yield list(zip(*_plan_document_splits(list(document_summaries), at_any_depth)))


def _find_record_boundaries(
    document: Document, split: dict, context: SplitStartContext, at_any_depth: bool
) -> Iterator[tuple]:
    """Yield each block from the split onward with its record start (True) and end (False) positions.

    Each boundary includes the namespace bindings that a record starting there inherits.
    """
    state = context.state
    depth = context.depth
    bindings = context.bindings
    tags_seen = 0
    for offset, data in document.body(split["start"]):
        markup = document.markup(offset, data, state, dict(split["last_closers"]))
        tag_selector = (
            slice(None) if context.by_depth else markup.matching(document.record_tags)
        )
        positions = markup.places[tag_selector]
        deltas = markup.steps[tag_selector]
        is_closed = ~np.isin(tags_seen + np.arange(len(deltas)), context.unclosed)
        depths = np.cumsum(np.append(depth, deltas * is_closed))
        # Clamp the depth at zero on unmatched end tags.
        depths -= np.minimum.accumulate(depths).clip(max=0)
        starts = positions[(depths[:-1] == 0) & (deltas >= 0)].tolist()
        ends = positions[depths[:-1] + deltas == 0].tolist()
        scopes = [[]] * len(starts)
        if at_any_depth:
            *scopes, bindings = markup.bindings_at(starts, bindings)
        boundaries = [(pos, True, scope) for pos, scope in zip(starts, scopes)]
        boundaries += [(TAG.match(markup.plain, pos).end(), False, []) for pos in ends]
        yield offset, markup.data, sorted(boundaries)
        state = markup.state
        depth = depths[-1]
        tags_seen = tags_seen + len(deltas)


def _iter_segments(
    document: Document, split: dict, context: SplitStartContext, at_any_depth: bool
) -> Iterator[tuple[bytes, bool, list[Binding]]]:
    """Yield records that start in a split (True) and, unless ``at_any_depth``, the gaps (False)."""
    parts = None
    segment_info = (False, [])
    include_gaps = not at_any_depth
    for offset, data, boundaries in _find_record_boundaries(
        document, split, context, at_any_depth
    ):
        is_in_split = offset < split["end"] or document.is_serial
        segment_start = 0
        if include_gaps and is_in_split and offset == document.body_offset:
            parts = []
        if parts is None and not is_in_split:
            return
        for pos, starts_record, bindings in boundaries:
            if parts is not None:
                yield b"".join([*parts, data[segment_start:pos]]), *segment_info
            if starts_record and not is_in_split:
                return
            if starts_record or parts is not None:
                parts = [] if starts_record or include_gaps else None
                segment_start = pos
                segment_info = (starts_record, bindings)
        if parts is not None:
            parts.append(data[segment_start:])
    if parts is not None:
        root_end_pattern = rb"</%s\s*>" % re.escape(document.root.encode())
        yield re.sub(root_end_pattern, b"", b"".join(parts)), *segment_info


def _may_contain_records(document: Document, gap: bytes) -> bool:
    """Return whether a gap contains tags, malformed sections or external entity references."""
    stripped = COMPLETE_SECTION_PATTERN.sub(b"", gap)
    external_refs = document.declarations.external
    if external_refs and not external_refs.isdisjoint(
        ENTITY_REFERENCE.findall(stripped)
    ):
        return True
    if b"<" not in stripped:
        return False
    try:
        return (
            len(ElementTree.fromstring(b"<gap>%s</gap>" % gap.replace(b"&", b" "))) > 0
        )
    except ElementTree.ParseError:
        return True


def _is_single_element(text: bytes) -> bool:
    try:
        expat.ParserCreate().Parse(text.replace(b"&", b" "), True)
    except expat.ExpatError:
        return False
    return True


def _split_segment(document: Document, text: bytes) -> list[bytes]:
    """Split a segment into records.

    A segment holds several records if a later one closes what a malformed one left open.
    """
    if not document.record_start.search(text, 1) or _is_single_element(text):
        return [text]
    masked = COMPLETE_SECTION_PATTERN.sub(lambda section: b" " * len(section[0]), text)
    starts = [tag.start() for tag in document.record_start.finditer(masked, 1)]
    bounds = pairwise([0, *starts, len(text)])
    return [
        text[start : start + len(masked[start:end].rstrip())] for start, end in bounds
    ]


def _records(
    open_document: DocumentOpener, at_any_depth: bool, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield ``RECORD_SCHEMA`` batches for each split.

    Unexpected markup between the root's children is also emitted as a record.
    """
    for split, context in (
        plan for batch in batches for plan in tasks.iter_rows(batch)
    ):
        document, records, batch_bytes = open_document(split["uri"]), [], 0

        def build_batch() -> tasks.Columns:
            metadata = (split[name] for name in ("name", "start", "received_at"))
            return *([value] * len(records) for value in metadata), records

        for text, is_record, scope in _iter_segments(
            document, split, SplitStartContext(**context), at_any_depth
        ):
            if is_record or _may_contain_records(document, text):
                segment_records = _split_segment(document, text.strip())
                records += (
                    document.self_contained(record, scope) for record in segment_records
                )
                batch_bytes += len(text)
            if batch_bytes >= tasks.SLICE_SIZE:
                yield build_batch()
                records, batch_bytes = [], 0
        yield build_batch()


def _stage_files(files: InputFiles) -> DataFrame:
    """Return the listing, staging the files in shared storage if only Spark readers can open them."""
    if binary_files.is_task_accessible(files.first_uri):
        return files.listing
    spark = files.listing.sparkSession
    folder = scratch_folder(spark, "documents")
    suffix = F.regexp_extract("name", r"\.\w+\z", 0)
    staged_df = files.listing.withColumn("path", F.concat(F.md5("uri"), suffix))
    binary_files.write_binary_files(staged_df, folder)
    uri = F.concat_ws("/", F.lit(binary_files.task_uri(spark, folder)), "path")
    return staged_df.withColumn("uri", uri)


def _compute_splits(files: InputFiles, split_bytes: int) -> DataFrame:
    """Return ``SPLIT_SCHEMA`` rows for all files. Compressed files are not splittable."""
    is_compressed = any_of(
        F.col("name").endswith(suffix) for suffix in COMPRESSED_SUFFIXES
    )
    stride = F.when(is_compressed, 2**62).otherwise(split_bytes)
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, stride)
    end = (F.col("start") + stride).alias("end")
    last_closers = F.create_map().cast("map<string, long>").alias("last_closers")
    split = F.struct("name", "uri", "received_at", "start", end, last_closers)
    return (
        _stage_files(files)
        .withColumn("start", F.explode(starts))
        .select(split.alias("split"))
    )


def extract_records(
    files: InputFiles, record_tag: str | None, at_any_depth: bool
) -> DataFrame:
    """Extract records as ``RECORD_SCHEMA`` rows, in file order across and within partitions.

    Raises ``ValueError`` if a file is not an XML document.
    """
    block_bytes = max(min(files.split_bytes, BLOCK_BYTES) // UNIT_BYTES, 1) * UNIT_BYTES
    open_document = partial(Document, block_bytes=block_bytes, record_tag=record_tag)

    def partition_in_file_order(df: DataFrame) -> DataFrame:
        sort_keys = "split.name", "split.start"
        return df.repartitionByRange(files.tasks, *sort_keys).sortWithinPartitions(
            *sort_keys
        )

    splits_df = _compute_splits(
        files, max(files.split_bytes // block_bytes, 1) * block_bytes
    )
    planned_dfs = []
    summarize = partial(_summarize_split, open_document, at_any_depth)
    while True:
        summaries_df = tasks.map_rows(
            partition_in_file_order(splits_df), summarize, SPLIT_SUMMARY_SCHEMA
        )
        sorted_df = summaries_df.repartition("split.uri").sortWithinPartitions(
            "split.uri", "split.start"
        )
        plans_df, metrics = materialize_with_metrics(
            tasks.map_partitions(
                sorted_df,
                partial(_plan_partition_splits, at_any_depth),
                SPLIT_PLAN_SCHEMA,
            ),
            unplanned=F.count_if(F.isnull("opening")),
            foreign=F.min(F.when(~F.col("is_xml"), F.col("split.name"))),
        )
        if metrics["foreign"]:
            raise ValueError(
                f"there is no {record_tag or 'root'} element in {metrics['foreign']}"
            )
        planned_dfs.append(
            plans_df.filter("opening IS NOT NULL").select("split", "opening")
        )
        if not metrics["unplanned"]:
            extract = partial(_records, open_document, at_any_depth)
            return tasks.map_partitions(
                partition_in_file_order(union_all(planned_dfs)), extract, RECORD_SCHEMA
            )
        splits_df = plans_df.filter("opening IS NULL").select("split")
