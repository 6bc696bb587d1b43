"""Apply an XML file's DTD declarations to its individual records.

Each record is parsed separately from its document, so it is prefixed with the entities and
attribute defaults it depends on. Unused declarations are omitted, as a DTD can be far larger than
a record. Entities that contain markup are expanded inline instead, since they may contain entire
records. External resources are never fetched.
"""

from __future__ import annotations

import re
from contextlib import suppress
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

ENTITY_REFERENCE = re.compile(rb"&[^\s&;#<]+;")
# Characters that must be escaped to round-trip through an entity declaration.
SPECIAL_IN_ENTITY = re.compile(rb'[&%"\r]')

# As in Expat, entity expansion is capped at this factor or this many bytes, whichever is larger.
MAX_AMPLIFICATION = 100
AMPLIFICATION_THRESHOLD_BYTES = 2**23


class Declarations:
    """Entity and attribute-list declarations collected from an Expat parser.

    ``have_markup`` is true if any entity contains markup, and ``external`` holds the references to
    external entities.
    """

    def __init__(self, parser: expat.XMLParserType):
        self.have_markup, self.external = False, set()
        self._entities: dict[bytes, bytes] = {}
        self._written_out: dict[bytes, bytes] = {}
        self._declared_attributes: set[tuple[str, str]] = set()
        self._attribute_rules: list[tuple[re.Pattern, bytes]] = []
        parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_ALWAYS)
        parser.EntityDeclHandler, parser.AttlistDeclHandler = (
            self._add_entity,
            self._add_attribute,
        )

    def _add_entity(self, name: str, is_parameter: int, text: str | None, *_) -> None:
        if is_parameter:
            return
        if text is None:
            self.external.add(f"&{name};".encode())
        else:
            self._entities[f"&{name};".encode()] = text.encode()
            self.have_markup |= "<" in text

    def _add_attribute(
        self, element: str, name: str, attr_type: str, default: str | None, _
    ) -> None:
        """Register a declaration if it affects values. Non-CDATA types normalize whitespace."""
        is_first = (element, name) not in self._declared_attributes
        self._declared_attributes.add((element, name))
        if not is_first or (attr_type == "CDATA" and default is None):
            return
        if default is None:
            pattern, value = (
                rf"""{re.escape(name)}\s*=\s*(?:"[^"<]*|'[^'<]*)[\s&]""",
                "#IMPLIED",
            )
        else:
            pattern = rf"<{re.escape(element)}[\s/>]"
            value = quoteattr(default)
        declaration = f"<!ATTLIST {element} {name} {attr_type if attr_type == 'CDATA' else 'NMTOKENS'} {value}>"
        self._attribute_rules.append(
            (re.compile(pattern.encode()), declaration.encode())
        )

    def _entities_of(self, record: bytes) -> dict[bytes, bytes]:
        """Return the entities that a record references, directly or transitively."""
        used = {}
        texts = [record] if self._entities else []
        for reference in (
            ref for text in texts for ref in ENTITY_REFERENCE.findall(text)
        ):
            if reference in self._entities and reference not in used:
                used[reference] = self._entities[reference]
                texts.append(used[reference])
        return used

    def doctype_for(self, record: bytes) -> bytes:
        """Build a minimal DOCTYPE for the record, or return empty bytes if it needs none."""
        declarations = [
            decl for pattern, decl in self._attribute_rules if pattern.search(record)
        ]
        for reference, text in self._entities_of(record).items():
            escaped = SPECIAL_IN_ENTITY.sub(lambda match: b"&#%d;" % match[0][0], text)
            declarations.append(b'<!ENTITY %s "%s">' % (reference[1:-1], escaped))
        return (
            b"<!DOCTYPE record [%s]>" % b"".join(declarations) if declarations else b""
        )

    def _markup_of(self, reference: bytes) -> bytes:
        """Expand a reference, or return it as is if the entity has no markup or is malformed."""
        if reference in self._entities and reference not in self._written_out:
            parser = expat.ParserCreate("UTF-8")
            parts = []
            text = ""
            with suppress(expat.ExpatError):
                parser.Parse(self.doctype_for(reference) + b"<record>")
                parser.DefaultHandlerExpand = parts.append
                parser.Parse(reference + b"</record>", True)
                text = "".join(parts).removesuffix("</record>")
            self._written_out[reference] = text.encode() if "<" in text else reference
        return self._written_out.get(reference, reference)

    def with_markup(self, data: bytes, masked: bytes) -> bytes:
        """Expand a block's markup entities, skipping references blanked out in ``masked``.

        Raises ``ValueError`` if the expansion exceeds the amplification limit.
        """
        remaining_bytes = max(
            MAX_AMPLIFICATION * len(data), AMPLIFICATION_THRESHOLD_BYTES
        )

        def expand_reference(match: re.Match) -> bytes:
            nonlocal remaining_bytes
            is_unmasked = masked.startswith(b"&", match.start())
            text = self._markup_of(match[0]) if is_unmasked else match[0]
            if (remaining_bytes := remaining_bytes - len(text)) < 0:
                raise ValueError(
                    f"entities lengthen an XML document {MAX_AMPLIFICATION}-fold"
                )
            return text

        return ENTITY_REFERENCE.sub(expand_reference, data)
