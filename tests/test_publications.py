import pytest

from tablewright.plans.publications import identities, normalize, schema
from tablewright.plans.publications.records import (
    first_records,
    parse_records,
    with_status,
)
from tablewright.plans.publications.schema import (
    AUTHOR_FACTS,
    AUTHORS,
    REJECTED_RECORDS,
)
from tablewright.sources.scratch import materialize
from tests.comparison import assert_rows, plan_of, collect_row_counts
from tests.samples import make_article, records

ALL_TABLES = (*schema.NORMALIZED_TABLES, REJECTED_RECORDS)
STUDY_GROUP = "<Author><CollectiveName>Study Group</CollectiveName></Author>"


@pytest.fixture
def delivery(table):
    return lambda *texts, **kwargs: table(
        records(*texts, **kwargs), schema.RECORD_COLUMNS
    )


def test_assigns_status_to_each_record(delivery):
    empty_details = "<PubDetails><Journal/><ArticleTitle/></PubDetails>"
    # Synthetic, deliberately invalid records.
    cases = {
        make_article(1)[:-3]: "malformed",
        make_article(1, title="R & D"): "malformed",
        make_article(1, title="<i>open"): "malformed",
        make_article(1) * 2: "malformed",
        "<Book/>": "malformed",
        "": "malformed",
        '<Article PMID="x"><PubDetails><Journal/></PubDetails></Article>': "incomplete",
        '<Article PMID="1"><Journal/><ArticleTitle/></Article>': "incomplete",
        make_article("1.0"): "bad_pmid",
        make_article(1).replace(' PMID="1"', ""): "bad_pmid",
        f"<Article PMID=' +01 '>{empty_details}</Article>": "loaded",
        make_article(1): "repeated_pmid",
    }
    status_df = with_status(parse_records(delivery(*cases)))
    assert_rows(status_df.select("record_no", "status"), enumerate(cases.values(), 1))


def test_extracts_full_untrimmed_text_in_single_parse(delivery):
    title = " <i>E. <b>coli</b></i> &lt;i&gt; &#946;<![CDATA[<&>]]><!-- note -->\n"
    authors = [
        "<Author/>",
        "<Author> <ForeName>Al</ForeName></Author>",
        "<Author><LastName>O<sub>2</sub> </LastName><ForeName/><Initials></Initials></Author>",
        STUDY_GROUP,
    ]
    articles_df = first_records(
        parse_records(delivery(make_article(1, *authors, title=title)))
    )
    assert plan_of(articles_df).count("ArrowEvalPython") == 1
    (row,) = articles_df.collect()
    assert row.article_title == " E. coli <i> β<&>\n"
    assert row.authors == [
        (None, " ", " "),
        ("Al", "Al", " "),
        ("O2 ", "", ""),
        ("Study Group", " ", " "),
    ]


def test_external_entities_are_not_resolved(delivery, tmp_path):
    # Synthetic record with an XML external entity (XXE) payload.
    (tmp_path / "private").write_text("private")
    doctype = f'<!DOCTYPE Article [<!ENTITY x SYSTEM "file://{tmp_path}/private">]>'
    parsed_df = parse_records(delivery(doctype + make_article(1, title="&x;")))
    assert_rows(parsed_df.select("reason"), [("malformed",)])


def test_identity_resolution_merges_name_variants_and_disambiguates_shared_names(
    delivery,
):
    consortium = [f"Member{i}/Pat/P" for i in range(40)]
    core_authors = ["Abe", "Bey", "Cho", "Diaz"]
    coauthor_lists = [
        [*core_authors, *(f"Guest{size}x{i}" for i in range(size - 5))]
        for size in (30, 31, 500)
    ]
    # Each case is (true identity, name as written, co-authors, shared journal or None).
    cases = [
        ("anna", "Müller/Anna K/AK", ["Rossi"], None),
        ("anna", "MULLER /A K/AK", ["Rossi", "Okoye"], None),
        ("anna", "Muller/Anna K", ["Okoye"], "Bone"),
        ("anna", "Muller/Anna K/AK", [], "Bone"),
        ("anna", "Muller/Anna K/AK", ["Stranger"], None),
        ("axel", "Muller/Axel K/AK", ["Rossi"], None),
        *[("chemist", "Wang/Wei/W", ["Sato"], None)] * 3,
        *[("surgeon", "Wang/Wei/W", ["Novak"], None)] * 3,
        ("either wang", "Wang/Wei/W", [], None),
        ("physicist", "Kim/J/J", consortium, None),
        ("physicist", "Kim/J/J", consortium[1:], None),
        *(("chair", "Lee/H/H", coauthors, None) for coauthors in coauthor_lists),
        *[("another lee", "Lee/H/H", ["Park"], None)] * 3,
        ("another kim", "Kim/J/J", [], None),
        ("nobody", "<Author/>", ["Sato"], None),
        ("nobody else", "<Author/>", ["Sato"], None),
    ]
    xml_records = [
        make_article(pmid, name, *coauthors, journal=journal or f"Journal {pmid}")
        for pmid, (_, name, coauthors, journal) in enumerate(cases)
    ]
    articles_df = materialize(first_records(parse_records(delivery(*xml_records))))
    resolved = identities.resolve_identities(
        normalize.number_articles(articles_df)
    ).collect()
    assert len(resolved) == sum(1 + len(coauthors) for _, _, coauthors, _ in cases)
    matches = {
        (cases[row.pmid][0], row.person_id)
        for row in resolved
        if row.list_position == 1
    }
    assert (
        len(matches)
        == len({person for person, _ in matches})
        == len({i for _, i in matches})
    )
