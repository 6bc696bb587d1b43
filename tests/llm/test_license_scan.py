from random import Random

import pytest

from tablewright.llm import license_scan, queries
from tablewright.llm.license_texts import BASE_PHRASES, NOTICES, TEMPLATES, Template
from tests.comparison import assert_rows, plan_of, recorded_writes, find_shuffles
from tests.llm import plain


def find_exact_matches(text: str | None, templates) -> list[tuple]:
    words = plain.tokenize_license(text)
    phrases = [plain.tokenize_license(template.text) for template in templates]
    return sorted(
        (start, start + len(phrase), template_id, templates[template_id].label, 1.0)
        for template_id, phrase in enumerate(phrases)
        for start in range(len(words))
        if words[start] == phrase[0] and words[start : start + len(phrase)] == phrase
    )


def get_notice_matches(row) -> list:
    return [match for match in row.matches if TEMPLATES[match.template] in NOTICES]


def apply_random_edits(words: list[str], n_edits: int, rng: Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = [
            plain.generate_prose(rng.random(), 1) + "x"
        ] * n_inserted
    return words


def test_finds_all_occurrences_of_exact_phrases(corpus):
    rng = Random(0)
    fragments = [
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "Under the",
        "MIT\nLicense",
        "MİT license",
        "ncé",
        "_",
    ]
    noisy_rows = [(100 + i, " ".join(rng.choices(fragments, k=i))) for i in range(120)]
    long_text = f"{plain.generate_prose(0, 100_000)} {'cc by nc ' * 5000} Apache License, Version 2.0"
    rows = [
        *plain.EDGE_CASE_ROWS,
        *noisy_rows,
        noisy_rows[50],
        (None, "cc by nc"),
        (7, long_text),
    ]
    templates = [
        *BASE_PHRASES,
        Template("overlap", "a a a a"),
        Template("accent", "École école x"),
    ]
    rows.append((8, "ÉCOLE éCOLE x, école école x"))
    actual = [
        (row.doc_id, row.n_words, [*map(tuple, row.matches)])
        for row in license_scan.scan(corpus(rows), templates).collect()
    ]
    expected = [
        (doc_id, len(plain.tokenize_license(text)), find_exact_matches(text, templates))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_distinguishes_similar_notices_and_finds_adjacent_repeats(corpus):
    rows = [
        (i, f"{plain.generate_prose(i, i)} {notice.text * 2}")
        for i, notice in enumerate(NOTICES)
    ]
    rows = [
        (doc_id, text.replace("2.0Licensed", "2.0 Licensed")) for doc_id, text in rows
    ]
    for row in license_scan.scan(corpus(rows)).collect():
        label, text, _ = NOTICES[row.doc_id]
        starts = [row.doc_id, row.doc_id + len(plain.tokenize_license(text))]
        actual = [
            (match.start, match.label, match.similarity)
            for match in get_notice_matches(row)
        ]
        assert actual == [(start, label, 1.0) for start in starts]


def test_edited_notices_are_matched_and_scored_by_edit_distance(corpus):
    rng, texts, expected_labels = Random(1), [], []
    for i in range(330):
        notice = NOTICES[i % len(NOTICES)]
        words = plain.tokenize_license(notice.text)
        variant = apply_random_edits(
            words, rng.randint(0, int(notice.tolerance * len(words))), rng
        )
        texts.append(
            f"{plain.generate_prose(i, i % 7)} {' '.join(variant)} {plain.generate_prose(-i, i % 5)}"
        )
        expected_labels.append(notice.label)
    rows = license_scan.scan(corpus(enumerate(texts))).collect()
    for row in rows:
        for start, end, template_id, _, similarity in row.matches:
            words = plain.tokenize_license(TEMPLATES[template_id].text)
            distance = plain.edit_distance(
                plain.tokenize_license(texts[row.doc_id])[start:end], words
            )
            assert (
                similarity == pytest.approx(1 - distance / len(words))
                and similarity >= 0.8
            )
    label_pairs = [
        (
            [match.label for match in get_notice_matches(row)],
            expected_labels[row.doc_id],
        )
        for row in rows
    ]
    assert all(len(actual) == 1 for actual, _ in label_pairs)
    assert sum(actual == [expected] for actual, expected in label_pairs) > 0.9 * len(
        texts
    )


def test_matches_notice_at_max_edit_distance_with_edits_near_both_ends(corpus):
    variants = []
    for notice in NOTICES:
        words = plain.tokenize_license(notice.text)
        with_deletions = [words[0], *words[3:-3], words[-1]]
        with_insertions = [*words[:2], "added", *words[2:-2], "added", *words[-2:]]
        for variant in (with_deletions, with_insertions):
            remaining_edits = int(notice.tolerance * len(words)) - abs(
                len(variant) - len(words)
            )
            if remaining_edits >= 0:
                variant[6 : 6 + remaining_edits] = ["changed"] * remaining_edits
                variants.append(variant)
    texts = (" ".join(["before"] * 9 + variant + ["after"] * 9) for variant in variants)
    for row in license_scan.scan(corpus(enumerate(texts))).collect():
        (match,) = get_notice_matches(row)
        assert (
            abs(match.start - 9) <= 3
            and abs(match.end - 9 - len(variants[row.doc_id])) <= 3
        )


def test_scan_matches_brute_force_substring_search(corpus):
    (notice,) = (notice for notice in NOTICES if notice.label == "bsd-2-clause")
    words = plain.tokenize_license(notice.text)
    rng = Random(2)
    texts = []
    max_edits = int(notice.tolerance * len(words))
    for i in range(400):
        # A run of insertions or deletions shifts one end far from the top-voted alignment diagonal.
        variant = apply_random_edits(words, rng.randint(0, 6), rng)
        run_length = rng.randint(0, max_edits)
        pos = rng.choice(
            [2, 5, len(variant) // 2, len(variant) - run_length - 2, len(variant) - 2]
        )
        variant[pos : pos + run_length * (i % 2)] = ["added"] * run_length * (1 - i % 2)
        texts.append(
            rng.choices(words, k=i % 23) + variant + rng.choices(words, k=i % 19)
        )
    rows = license_scan.scan(
        corpus(enumerate(map(" ".join, texts))), [notice]
    ).collect()
    actual = {
        row.doc_id: [
            round((1 - match.similarity) * len(words)) for match in row.matches
        ]
        for row in rows
    }
    min_distances = [plain.substring_edit_distance(text, words) for text in texts]
    assert actual == {
        i: [distance] * (distance <= max_edits)
        for i, distance in enumerate(min_distances)
    }
    assert {0, max_edits, max_edits + 1} <= set(min_distances)


def test_reordered_fragmented_or_truncated_notices_do_not_match(corpus):
    (words,) = (
        plain.tokenize_license(notice.text)
        for notice in NOTICES
        if notice.label == "mit"
    )
    chunks = [" ".join(words[i : i + 6]) for i in range(0, len(words), 6)]
    texts = [
        " ".join(chunks[::-1]),
        " and so on and on ".join(chunks),
        " ".join(chunks[:6]),
    ]
    result = license_scan.scan(corpus([*enumerate(texts)] * 3))
    assert_rows(result.select("doc_id", "matches"), [(0, []), (1, []), (2, [])] * 3)
    assert license_scan.scan(corpus([])).isEmpty()


@pytest.mark.parametrize(
    "templates", [[], [Template("x", "MIT")], [Template("x", "a " * 9, 0.4)]]
)
def test_rejects_templates_undetectable_by_ngram_voting(corpus, templates):
    with pytest.raises(ValueError, match="words"):
        license_scan.scan(corpus([]), templates)


def test_license_findings_match_reference_without_python_udfs_or_ngram_shuffles(
    spark, medium_data, documents, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        base_matches = find_exact_matches(text, BASE_PHRASES)
        all_matches = find_exact_matches(text, TEMPLATES)
        starts = (
            (base_matches[0][0], base_matches[-1][0]) if base_matches else (None, None)
        )
        labels = (
            ",".join(sorted({match[3] for match in matches}))
            for matches in (base_matches, all_matches)
        )
        counts = len(plain.tokenize_license(text)), len(base_matches)
        return doc_id, *counts, *starts, *labels, float(any(all_matches))

    with recorded_writes() as writes:
        result = queries.license_findings(spark, medium_data)
    assert_rows(result, [build_expected_row(*document) for document in documents])
    assert {"mit", "gpl-3", "all-rights-reserved"} < {
        row.labels for row in result.collect()
    }
    assert not find_shuffles("gram", writes)
    plans = "".join(map(plan_of, [*writes, result]))
    assert "Python" not in plans and "InArrow" not in plans
