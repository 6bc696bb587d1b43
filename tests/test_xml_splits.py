"""Test reading XML across input splits on synthetic documents, some deliberately malformed."""

import gzip
from random import Random
from xml.etree import ElementTree
from xml.parsers import expat

import pytest

from tablewright.plans.incidents.schema import EXPORT_SCHEMA
from tablewright.plans.publications.schema import RECORD_COLUMNS
from tablewright.sources.xml_declarations import Declarations
from tablewright.sources.xml_files import read_xml, read_xml_records
from tests.comparison import assert_rows, plan_of, recorded_writes, find_shuffles
from tests.samples import mount_as_hadoop_uri

WELL_FORMED_RECORDS = [
    '<Item n="1">plain é</Item>',
    "<Item><![CDATA[</Item><Item> <!-- ]]></Item>",
    "<Item><!-- <Item>commented out</Item> <![CDATA[ --></Item >",
    "<Item><?note </Item> --> ?>]]&gt; --> ?></Item\n>",
    '<Item a="/>" b=\'">\'/>',
    "<Item><Part><Item>nested</Item><Item/></Part>text /></Item>",
    "<Item><ItemName>㰀Ā㰼㰀 😀</ItemName></Item>",
    f"<Item>{'long text ' * 40}<!--{'<Item>' * 50}--></Item>",
]
RECORD_SEPARATORS = [
    "",
    "\n",
    " text ",
    "<!--<Item></Item>-->",
    "<![CDATA[<Item>]]>",
    "<?pi <Item>?>",
]
TRUNCATED_RECORDS = [
    "<Item><Part>cut sh",
    '<Item><Part a="cu',
    "<Item><Part>x</Part></Item",
    "<It",
    "<Item>a & b<!-- <Item>commented out</Item> --></Item>",
    "<Item>stray</i> end</Item>",
]
# ElementTree does not expand parameter entities, so this declaration is inlined in its input.
NESTED_ENTITY_DECLARATION = "<!ENTITY firm 'A &amp; B'>"
DOCTYPE = f"""<!DOCTYPE Items [
    <!ENTITY % late "{NESTED_ENTITY_DECLARATION}"> %late;
    <!ENTITY quoted '"&firm;" 5&#37; &#38;#60;'>
    <!ENTITY part "<m:Part by='&firm;'>&quoted;<![CDATA[&pair;</Item>]]></m:Part>">
    <!ENTITY pair "<Item>one</Item><!-- <Item> --><Item>&part;</Item>">
    <!ATTLIST Item state CDATA "new &firm;" codes NMTOKENS #IMPLIED n CDATA #IMPLIED>
    <!ATTLIST Item n CDATA "declared too late">
]>"""
DTD_DEPENDENT_FRAGMENTS = [
    "&pair;",
    "&quoted;",
    "<Item>&part;<!-- &pair; --></Item>",
    '<Item state="old" codes=" a  b " m:by="&firm;"><o:Part/></Item>',
    '<Item xmlns:m="urn:own"><m:Part/></Item>',
    "<![CDATA[ <Item> <![CDATA[ &pair; ]]>",
    "<?note <? <Item> ?>",
    '<Empty xmlns:m="urn:closed-at-once"/>',
]


def document(
    fragments, seed: int = 0, between=RECORD_SEPARATORS, prolog: str = ""
) -> str:
    rng = Random(seed)
    return f"{prolog}<Items>{''.join(xml + rng.choice(between) for xml in fragments)}</Items>\n"


def element_text(element: ElementTree.Element) -> str:
    """Serialize an element as canonical XML so that equivalent markup compares equal."""
    element.tail = None
    return ElementTree.canonicalize(
        ElementTree.tostring(element), rewrite_prefixes=True
    )


@pytest.fixture
def split_into(settings):
    def set_split_size(split_bytes: int) -> None:
        sizes = {"maxPartitionBytes": split_bytes, "openCostInBytes": 10**6}
        settings({f"spark.sql.files.{name}": str(size) for name, size in sizes.items()})

    return set_split_size


@pytest.fixture
def assert_read(spark, tmp_path, split_into):
    def assert_records(expected: list[str], split_bytes: int, **options) -> None:
        split_into(split_bytes)
        rows = (
            read_xml(spark, str(tmp_path), "Item", **options)
            .sort("record_no")
            .collect()
        )
        assert [(row.record_no, row.record_xml) for row in rows] == [
            *enumerate(expected, 1)
        ]

    return assert_records


@pytest.mark.parametrize("split_bytes", [44, 200, 10**6])
def test_reads_all_root_children_across_encodings(assert_read, tmp_path, split_bytes):
    records = [
        *WELL_FORMED_RECORDS,
        "<Other><Item>no child of the root</Item></Other>",
        *WELL_FORMED_RECORDS[::-1],
    ]
    expected = []
    for encoding in sorted(
        ["UTF-8", "utf-8-sig", "UTF-16", "UTF-16BE", "UTF-32", "ISO-8859-1"]
    ):
        encodable_records = [
            xml for xml in records if encoding != "ISO-8859-1" or "😀" not in xml
        ]
        prolog = f'<?xml version="1.0" encoding="{encoding.removesuffix("-sig")}"?>'
        prolog += '<!-- <Item> --><!DOCTYPE Items [<!ENTITY unused "<Item>]>">]>'
        content = document(encodable_records, len(expected), prolog=prolog).encode(
            encoding
        )
        (tmp_path / f"{encoding}.xml").write_bytes(content)
        expected += encodable_records
    (tmp_path / "y.xml").write_text("<Items/>")
    (tmp_path / "z é+.xml.gz").write_bytes(gzip.compress(document(records).encode()))
    assert_read(expected + records, split_bytes)


@pytest.mark.parametrize("split_bytes", [20, 100, 10**6])
def test_malformed_record_does_not_affect_other_records(
    assert_read, tmp_path, split_bytes
):
    rng = Random(split_bytes)
    valid = WELL_FORMED_RECORDS[0]
    documents = [
        [
            xml
            for malformed in TRUNCATED_RECORDS * 3
            for xml in (rng.choice(WELL_FORMED_RECORDS), malformed)
        ],
        [
            valid,
            "<Item><!-- cut",
            valid,
            "<Item><![CDATA[ cut",
            valid,
            "<Item><? cut",
            valid,
        ],
        [valid, "<Item><Part><!-- cut", valid, WELL_FORMED_RECORDS[2], valid],
        [valid, "<Item><Part><![CDATA[ cut", valid, WELL_FORMED_RECORDS[1], valid],
        [
            valid,
            "<Item><Part>cut",
            valid,
            "<Item>twice</Item></Item>",
            valid,
            "<Item><Part>last",
        ],
    ]
    for file_index, records in enumerate(documents):
        (tmp_path / f"{file_index}.xml").write_text(document(records, between=["\n"]))
    (tmp_path / "truncated.xml").write_text(f"<Items>{valid}<Item>and then noth")
    assert_read([*sum(documents, []), valid, "<Item>and then noth"], split_bytes)


@pytest.mark.parametrize("split_bytes", [48, 10**6])
def test_reads_records_at_any_depth_without_wrapper_elements(
    assert_read, tmp_path, split_bytes
):
    records = [*WELL_FORMED_RECORDS, *WELL_FORMED_RECORDS[::-1]]
    header = f"<Header>{'<Line>no item</Line>' * 30}</Header>"
    wrapped = [
        f"{'<Group>' * (i % 3)}{x}{'</Group>' * (i % 3)}" for i, x in enumerate(records)
    ]
    (tmp_path / "1.xml").write_text(
        document([header, "<Body>", *wrapped, "</Body>", header])
    )
    (tmp_path / "2.xml").write_text(document([header]))
    corrupt_file_records = [
        WELL_FORMED_RECORDS[0],
        TRUNCATED_RECORDS[0],
        WELL_FORMED_RECORDS[1],
    ]
    (tmp_path / "3.xml").write_text(
        document(["<Body>", *corrupt_file_records, "</Body>"], between=[""])
    )
    assert_read(records + corrupt_file_records, split_bytes, at_any_depth=True)


def test_records_are_numbered_without_shuffling_xml(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in ("é.xml", "z.xml"):
        (tmp_path / name).write_text(
            document([f"<Item>{name}</Item>", *WELL_FORMED_RECORDS])
        )
    with recorded_writes() as written_dfs:
        result_df = read_xml(spark, str(tmp_path), "Item", after=10**13).drop(
            "received_at"
        )
    assert not find_shuffles("record_xml", written_dfs) and "Exchange" not in plan_of(
        result_df
    )
    expected = [
        "<Item>z.xml</Item>",
        *WELL_FORMED_RECORDS,
        "<Item>é.xml</Item>",
        *WELL_FORMED_RECORDS,
    ]
    assert_rows(result_df, enumerate(expected, 10**13 + 1))


def test_records_inherit_namespace_and_entity_declarations(spark, tmp_path):
    prolog = '<?xml version="1.0"?><!DOCTYPE r [<!ENTITY co "A &amp; B">]>'
    children = '<a><m:x>&co;</m:x></a><b xmlns:m="urn:own"><m:y/></b><c>&lt;</c>'
    xml = f'{prolog}<r xmlns:m="urn:math">{children}</r>'
    (tmp_path / "one.xml").write_text(xml)
    records = [
        row.record_xml for row in read_xml_records(spark, str(tmp_path)).collect()
    ]
    expected = [*map(ElementTree.tostring, ElementTree.fromstring(xml))]
    assert [
        ElementTree.tostring(ElementTree.fromstring(record)) for record in records
    ] == expected


@pytest.mark.parametrize("split_bytes", [52, 1500])
@pytest.mark.parametrize("at_any_depth", [False, True])
def test_records_match_full_document_parse(
    spark, tmp_path, split_into, split_bytes, at_any_depth
):
    rng, expected = Random(split_bytes), []

    def generate_fragment(depth: int) -> str:
        if not depth or rng.random() < 0.4:
            return rng.choice(
                [*WELL_FORMED_RECORDS, *RECORD_SEPARATORS, *DTD_DEPENDENT_FRAGMENTS * 3]
            )
        xmlns = rng.choice(
            ["", f' xmlns:m="urn:{rng.random()}"', " xmlns:o = 'urn:&firm;'"]
        )
        return f"<Group{xmlns}>{''.join(generate_fragment(depth - 1) for _ in range(3))}</Group>"

    def find_records(parent: ElementTree.Element) -> list[ElementTree.Element]:
        matches = (
            [x] if x.tag == "Item" or not at_any_depth else find_records(x)
            for x in parent
        )
        return sum(matches, [])

    for file_index, encoding in enumerate(["UTF-8", "UTF-16", "GB18030", "UTF-7"]):
        body = "".join(
            [*DTD_DEPENDENT_FRAGMENTS, *(generate_fragment(3) for _ in range(15))]
        )
        xml = f'{DOCTYPE}<Items xmlns:m="urn:root" xmlns:o="urn:other">{body}</Items>'
        declaration = f'<?xml version="1.0" encoding="{encoding}"?>'
        (tmp_path / f"{file_index}.xml").write_bytes(
            (declaration + xml).encode(encoding)
        )
        expected += map(
            element_text,
            find_records(
                ElementTree.fromstring(xml.replace("%late;", NESTED_ENTITY_DECLARATION))
            ),
        )
    split_into(split_bytes)
    result_df = read_xml(spark, str(tmp_path), "Item", at_any_depth=at_any_depth).sort(
        "record_no"
    )
    assert [
        element_text(ElementTree.XML(row.record_xml)) for row in result_df.collect()
    ] == expected


def test_reads_stateful_and_ascii_incompatible_encodings(assert_read, tmp_path):
    # In ISO-2022-JP and Johab, each sample character contains the byte for an ASCII "<".
    samples = {"ISO-2022-JP": "実社写者車手首受", "Johab": "暇" * 8, "IBM037": "été"}
    records = {
        encoding: [f"<Item>{text}</Item>"] * 5 for encoding, text in samples.items()
    }
    for file_index, encoding in enumerate(records):
        prolog = f'<?xml version="1.0" encoding="{encoding}"?>'
        content = document(records[encoding], prolog=prolog).encode(encoding)
        (tmp_path / f"{file_index}.xml").write_bytes(content)
    assert_read(sum(records.values(), []), split_bytes=20)


def test_copies_only_required_declarations_and_does_not_resolve_external_entities(
    assert_read, tmp_path
):
    entities = "".join(f'<!ENTITY e{i} "{i}">' for i in range(1000))
    declarations = '<!ENTITY more SYSTEM "more.xml"><!ATTLIST Item kind (a|b) #IMPLIED>'
    records = ['<Item kind="a">&amp;</Item>', "<Item>&e7;</Item>", "&more;", "<Item/>"]
    prolog = f"<!DOCTYPE Items [{entities}{declarations}]>"
    (tmp_path / "one.xml").write_text(document(records, between=["\n"], prolog=prolog))
    records[1] = f'<!DOCTYPE record [<!ENTITY e7 "7">]>{records[1]}'
    assert_read(records, split_bytes=10**6)


def test_entity_expansion_is_bounded():
    parser = expat.ParserCreate()
    declarations = Declarations(parser)
    nested_entities = "".join(
        f'<!ENTITY e{i + 1} "{f"&e{i};" * 10}">' for i in range(9)
    )
    parser.Parse(
        f'<!DOCTYPE r [<!ENTITY e0 "<a/>">{nested_entities}<!ENTITY loop "<a/>&loop;">]><r>'
    )
    block = b"&e1; &e9; &loop;"
    assert declarations.with_markup(block, block) == b"<a/>" * 10 + b" &e9; &loop;"
    with pytest.raises(ValueError, match="lengthen"):
        declarations.with_markup(b"&e4;" * 1000, b"&e4;" * 1000)


def test_reads_documents_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "one.xml").write_text(document(WELL_FORMED_RECORDS))
    result_df = read_xml(spark, mount_as_hadoop_uri(spark, tmp_path), "Item")
    assert_rows(result_df.drop("received_at"), enumerate(WELL_FORMED_RECORDS, 1))


def test_documents_without_record_tag_are_rejected(spark, tmp_path):
    (tmp_path / "one.xml").write_text(document(WELL_FORMED_RECORDS))
    with pytest.raises(ValueError, match="no Article element"):
        read_xml(spark, str(tmp_path), "Article")
