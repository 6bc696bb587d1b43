"""Builders for small test inputs. All people, addresses and records are synthetic."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime
from unittest import mock
from uuid import uuid4

import pytest

from tablewright.sources import filesystem

NOON = datetime(2024, 3, 1, 12)


def strike(line_no: int, **cells) -> dict:
    """Build a valid strike export row, with column overrides from ``cells``."""
    return {
        "line_no": line_no,
        "rid": str(line_no),
        "aircraft": "Airplane",
        "airport": "NORTH FIELD",
        "flight_date": "3/5/2005 0:00",
        "airline": "ACME",
        "origin": "Ohio",
        "flight_phase": "Climb",
        "sky_conditions": "No Cloud",
        "pilot_warned_flag": "Y",
        "altitude_ft": "1,500",
    } | cells


def request(seq: int, **overrides) -> dict:
    """Build a valid incident request, with ``overrides`` applied."""
    date_fields = {"flight_year": 2022, "flight_month": 3, "flight_day": 5}
    return strike(0) | {"seq": seq, "requested_at": NOON} | date_fields | overrides


def change(
    seq: int, dml_type: str, aid=None, name=None, email=None, affiliation=None, batch=0
):
    """Build an author change log record for one DML statement."""
    return (seq, batch, NOON, dml_type, aid, name, email, affiliation)


def make_upload(
    upload_id: int,
    hour: int,
    customer="Acme",
    year="2021",
    quarter="Q2",
    content=b"pdf",
):
    """Build a report upload record."""
    return (upload_id, NOON.replace(hour=hour), customer, year, quarter, content)


def author(name: str) -> str:
    """Build an author XML element from ``Last``, ``Last/Fore`` or ``Last/Fore/Initials``."""
    parts = zip(("LastName", "ForeName", "Initials"), name.split("/"))
    return (
        f"<Author>{''.join(f'<{tag}>{text}</{tag}>' for tag, text in parts)}</Author>"
    )


def make_article(
    pmid,
    *author_names: str,
    title="T",
    journal="Alpha",
    issn=None,
    date="<Year>2000</Year>",
):
    """Build an article XML element. Author names starting with ``<`` are used as raw author elements."""
    authors_xml = "".join(
        name if name.startswith("<") else author(name) for name in author_names
    )
    return (
        f'<Article PMID="{pmid}"><PubDetails><Journal>'
        + ("" if issn is None else f"<ISSN>{issn}</ISSN>")
        + f"<JournalIssue><PubDate>{date}</PubDate></JournalIssue>"
        + ("" if journal is None else f"<Title>{journal}</Title>")
        + f"</Journal><ArticleTitle>{title}</ArticleTitle>"
        + f"<AuthorList>{authors_xml}</AuthorList></PubDetails></Article>"
    )


def records(
    *xml_strings: str, first: int = 1, received_at: datetime = NOON
) -> list[tuple]:
    """Build XML records numbered sequentially from ``first``."""
    return [
        (record_no, received_at, xml)
        for record_no, xml in enumerate(xml_strings, first)
    ]


def mount_as_hadoop_uri(spark, local_dir) -> str:
    """Mount a local directory in ViewFs and return a URI that only Hadoop can open."""
    mount_table = uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./folder"
    spark._jsc.hadoopConfiguration().set(link_key, local_dir.as_uri())
    return f"viewfs://{mount_table}/folder"


@contextmanager
def stopped_at_commit(number: int = 1, published: bool = False):
    """Inject and expect a failure just before the ``number``-th commit, or just after if ``published``."""
    original_publish, commits = filesystem.publish, []

    def publish_with_failure(*args) -> None:
        commits.append(args)
        if len(commits) != number or published:
            original_publish(*args)
        if len(commits) == number:
            raise RuntimeError("the job was stopped")

    with (
        mock.patch.object(filesystem, "publish", publish_with_failure),
        pytest.raises(Exception, match="the job was stopped"),
    ):
        yield
