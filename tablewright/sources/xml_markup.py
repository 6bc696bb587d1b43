"""Lexical scanning used by tasks to locate the records in one split of an XML document.

This module does not parse records. It only distinguishes tags from tag-like text in comments, CDATA
sections and processing instructions, and tracks nesting depth. Documents are read in blocks that
start with ``<``, so no tag or delimiter spans two blocks. Each block is transcoded to UTF-8.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import count
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

import numpy as np

from tablewright.sources.binary_files import resolve_filesystem
from tablewright.sources.xml_declarations import Declarations

# Opening and closing delimiters of the sections whose content is not markup.
SECTION_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}
# The lexer state is the expected closing delimiter, or an empty string outside any section.
STATES = ("", *SECTION_DELIMITERS.values())
SECTION_START = re.compile("|".join(map(re.escape, SECTION_DELIMITERS)).encode())

_IN_TAG = rb"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+"""
TAG = re.compile(rb"<%s>?" % _IN_TAG)
EMPTY_TAG = re.compile(rb"<(?!/)%s(?<=/)>" % _IN_TAG)
BINDING_TAG = re.compile(rb"<(?!/)(?=[^<]*xmlns:)%s(?<!/)>" % _IN_TAG)
ATTRIBUTE = re.compile(rb"""\s([^\s=]+)\s*=\s*("[^"]*"|'[^']*')""")

# A namespace binding declared by an open element: the attribute name (``key``), its quoted ``uri``,
# and the depth of that element's content relative to the current depth (``level``).
Binding = dict
BINDINGS_SCHEMA = "array<struct<key: binary, uri: binary, level: long>>"

WIDE_ENCODINGS = ("utf-32-le", "utf-32-be", "utf-16-le", "utf-16-be")
# In these encodings, whether a byte represents ``<`` depends on the preceding bytes.
UNSPLITTABLE_ENCODINGS = ("hz", "iso2022", "johab", "utf-7")
DECLARED_ENCODING = re.compile(r"""<\?xml\s[^>]*encoding\s*=\s*["']([\w.-]+)""")
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")

# Replace undecodable bytes with an illegal XML character so that their record fails to parse.
codecs.register_error("forbid", lambda error: ("\x1a", error.end))


def _encoding(first_bytes: bytes) -> str:
    """Detect the encoding from the byte order mark, first character or XML declaration."""
    for encoding in WIDE_ENCODINGS:
        if first_bytes.startswith(
            ("\N{BYTE ORDER MARK}".encode(encoding), "<".encode(encoding))
        ):
            return encoding
    for family in ("latin-1", "cp037"):
        if match := DECLARED_ENCODING.match(first_bytes.decode(family)):
            return codecs.lookup(match[1]).name
    return "utf-8"


def get_bindings_in_scope(
    bindings: Sequence[Binding], min_depth: int, depth_delta: int
) -> list[Binding]:
    """Drop bindings that go out of scope at ``min_depth`` and rebase the rest by ``depth_delta``."""
    return [
        b | {"level": b["level"] - depth_delta}
        for b in bindings
        if b["level"] <= min_depth
    ]


class Document:
    """An XML file and its prolog metadata. ``root`` is None if the file is not an XML document.

    ``record_tag`` defaults to the name of the root's first child. If ``is_serial`` is true, the
    document can only be decoded sequentially, so its first split covers the entire file.
    """

    def __init__(self, uri: str, block_bytes: int, record_tag: str | None):
        (self._store, self._path), self._block_bytes = (
            resolve_filesystem(uri),
            block_bytes,
        )
        with self._store.open_input_stream(self._path) as stream:
            first_bytes = stream.read(1024)
        self._encoding = _encoding(first_bytes)
        self.is_serial = self._encoding.startswith(UNSPLITTABLE_ENCODINGS)
        first_text = first_bytes.decode(self._encoding, "ignore")
        may_be_xml = first_text.lstrip("\N{BYTE ORDER MARK} \t\r\n")[:1] in ("", "<")

        parser = expat.ParserCreate("UTF-8")
        elements = []
        head_blocks = {}
        parser.StartElementHandler = lambda *tag: elements.append(
            (*tag, parser.CurrentByteIndex)
        )
        self.declarations = Declarations(parser)
        with suppress(expat.ExpatError):
            for offset, head_blocks[offset] in self._blocks(0) if may_be_xml else ():
                for start in range(0, len(head_blocks[offset]), 1024):
                    if len(elements) < 2:
                        parser.Parse(head_blocks[offset][start : start + 1024])
                if len(elements) > 1:
                    break
        self.root, attributes, root_pos = elements[0] if elements else (None, {}, 0)
        name = re.escape(
            record_tag or (elements[1][0] if elements[1:] else "")
        ).encode()
        self.record_start = re.compile(rb"<%s(?=[\s/>])" % name)
        self.record_tags = re.compile(rb"<(?:%s[\s/>]|/%s\s*>)" % (name, name))
        self._prefixes = {
            key.encode(): quoteattr(uri).encode()
            for key, uri in attributes.items()
            if key.startswith("xmlns:")
        }

        # The body begins inside the root's start tag, unless the root is itself a record.
        self.body_offset, self._body_at = 0, root_pos + (self.root != record_tag)
        for self.body_offset, data in head_blocks.items():
            if self._body_at < len(data):
                break
            self._body_at -= len(data)

    def _chunks(self, start: int) -> Iterator[bytes]:
        """Yield chunks from byte offset ``start``, transcoded to UTF-8 if ``is_serial``."""
        decoder = codecs.getincrementaldecoder(self._encoding)("forbid")
        opener = self._store.open_input_file if start else self._store.open_input_stream
        with opener(self._path) as stream:
            if start:
                stream.seek(start)
            while chunk := stream.read(self._block_bytes):
                yield decoder.decode(chunk).encode() if self.is_serial else chunk
        yield decoder.decode(b"", final=True).encode()

    def _blocks(self, start: int) -> Iterator[tuple[int, bytes]]:
        """Yield blocks from byte offset ``start``, each with the offset of its first chunk."""
        encoding = "utf-8" if self.is_serial else self._encoding
        delimiter = "<".encode(encoding)
        offset = None
        parts = []
        for chunk_offset, chunk in zip(
            count(start, self._block_bytes), self._chunks(start)
        ):
            boundary = chunk.find(delimiter) if chunk_offset else 0
            while boundary > 0 and boundary % len(delimiter):
                boundary = chunk.find(delimiter, boundary + 1)
            if boundary >= 0 and offset is not None:
                yield offset, b"".join([*parts, chunk[:boundary]]).decode(
                    encoding, "forbid"
                ).encode()
            if boundary >= 0:
                offset, parts = chunk_offset, [chunk[boundary:]]
            elif offset is not None:
                parts.append(chunk)
        if offset is not None:
            yield offset, b"".join(parts).decode(encoding, "forbid").encode()

    def body(self, start: int) -> Iterator[tuple[int, bytes]]:
        """Yield blocks from byte offset ``start``, excluding the prolog."""
        for offset, data in () if start and self.is_serial else self._blocks(start):
            if offset >= self.body_offset:
                yield offset, (
                    data[self._body_at :] if offset == self.body_offset else data
                )

    def markup(
        self, offset: int, data: bytes, state: str, last_closers: Mapping[str, int]
    ) -> Markup:
        """Scan a block for tags, including those produced by entity expansion."""
        markup = Markup(offset, data, state, last_closers)
        if not self.declarations.have_markup:
            return markup
        return Markup(
            offset,
            self.declarations.with_markup(data, markup.plain),
            state,
            last_closers,
        )

    def self_contained(self, record: bytes, bindings: Sequence[Binding]) -> bytes:
        """Return the record with its inherited namespace prefixes and DTD declarations added."""
        for key, uri in (
            self._prefixes | {b["key"]: b["uri"] for b in bindings}
        ).items():
            is_used = key.removeprefix(b"xmlns:") + b":" in record
            name = re.match(rb"<[^\s/>]+", record)
            tag = TAG.match(record)
            if is_used and name and key not in dict(ATTRIBUTE.findall(tag[0])):
                record = b"%s %s=%s%s" % (name[0], key, uri, record[name.end() :])
        return self.declarations.doctype_for(record) + record


class Markup:
    """Tag positions (``places``) and depth deltas (``steps``) for a block starting in ``state``.

    ``plain`` is ``data`` with non-markup sections masked, and the ``state`` attribute is the lexer
    state at the end of the block. ``last_closers`` maps a closing delimiter to the block offset
    from which it is known not to occur again.
    """

    def __init__(
        self, offset: int, data: bytes, state: str, last_closers: Mapping[str, int]
    ):
        self.plain = bytearray(data + b" ")
        self.state = state
        self.has_opener = False
        self.data, start, pos = data, 0, 0
        while self.state or (match := SECTION_START.search(data, pos)):
            if not self.state:
                (start, pos), self.state = (
                    match.span(),
                    SECTION_DELIMITERS[match[0].decode()],
                )
                self.has_opener = True
            if (end := data.find(self.state.encode(), pos)) >= 0:
                pos = end + len(self.state)
            elif offset < last_closers.get(self.state, offset + 1):
                self.plain[start:] = b" "
                break
            self.plain[start:pos], self.state = b" " * (pos - start), ""

        byte_values = np.frombuffer(self.plain, np.uint8)
        self.places = np.flatnonzero(byte_values == ord("<"))
        self.steps = np.where(byte_values[self.places + 1] == ord("/"), -1, 1)
        if b"/>" in self.plain:
            self.steps[self.matching(EMPTY_TAG)] = 0

    def matching(self, pattern: re.Pattern) -> np.ndarray:
        """Return the indices of the tags that match ``pattern``."""
        return np.searchsorted(
            self.places, [tag.start() for tag in pattern.finditer(self.plain)]
        )

    def bindings_at(
        self, positions: Sequence[int], bindings: list[Binding]
    ) -> list[list[Binding]]:
        """Return the bindings at each position and at the block's end, given those at its start."""
        tags = BINDING_TAG.finditer(self.plain) if b"xmlns:" in self.plain else ()
        attrs_by_pos = {tag.end(): ATTRIBUTE.findall(tag[0]) for tag in tags}
        query_positions = [*positions, len(self.plain)]
        bindings_by_pos = {}
        prev_index = 0
        depths = np.cumsum(np.append(0, self.steps))
        for pos in (
            sorted({*attrs_by_pos, *query_positions})
            if attrs_by_pos or bindings
            else ()
        ):
            tag_index = np.searchsorted(self.places, pos)
            relative_depths = depths[prev_index : tag_index + 1] - depths[prev_index]
            bindings = get_bindings_in_scope(
                bindings, int(relative_depths.min()), int(relative_depths[-1])
            ) + [
                {"key": key, "uri": uri, "level": 0}
                for key, uri in attrs_by_pos.get(pos, ())
                if key.startswith(b"xmlns:")
            ]
            bindings_by_pos[pos], prev_index = bindings, tag_index
        return [bindings_by_pos.get(pos, []) for pos in query_positions]


@dataclass
class StateTransition:
    """The cumulative result of scanning a range of blocks from an initial lexer ``state``.

    ``opened_at`` is the offset of the block where the last section opens. ``change`` is the net
    depth delta, and ``lowest`` is the minimum depth before any tag. ``record_tags`` counts the
    record tags, ``strays`` counts those that close a record opened before the range, and
    ``unclosed`` holds the indices of those whose record is still open. ``bindings`` holds the
    namespace bindings declared by elements that are still open.
    """

    state: str
    opened_at: int | None = None
    change: int = 0
    lowest: int | None = None
    record_tags: int = 0
    strays: int = 0
    unclosed: list[int] = field(default_factory=list)
    bindings: list[Binding] = field(default_factory=list)

    def extend(self, offset: int, markup: Markup, record_deltas: list[int]) -> None:
        """Update the transition with the next block."""
        self.state, self.opened_at = markup.state, (
            offset if markup.has_opener else self.opened_at
        )
        if len(markup.steps):
            min_depth = self.change + int(
                (np.cumsum(markup.steps) - markup.steps).min()
            )
            self.lowest = (
                min_depth if self.lowest is None else min(min_depth, self.lowest)
            )
            self.change += int(markup.steps.sum())
        for tag_index, delta in enumerate(record_deltas, self.record_tags):
            if delta > 0:
                self.unclosed.append(tag_index)
            elif delta < 0 and self.unclosed:
                self.unclosed.pop()
            elif delta < 0:
                self.strays += 1
        self.record_tags += len(record_deltas)
