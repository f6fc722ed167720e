import random
import re

import pytest

from deskbook.llm import jobs
from deskbook.llm.license_scan import scan_licenses
from deskbook.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    write_corpus,
    with_edge_case_rows,
)


def tokenize(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_license_scan(text: str | None) -> tuple[int, list[tuple]]:
    """Try every template at every word offset and return the word count and sorted matches."""
    words = dict(enumerate(tokenize(text or "")))
    matches = []
    for template in DEFAULT_TEMPLATES:
        template_words = [
            (word, n % 2)
            for n, part in enumerate(re.split("[{}]", template.text))
            for word in tokenize(part)
        ]
        for start in range(-len(template_words), len(words)):
            missing = [
                is_required
                for pos, (word, is_required) in enumerate(template_words, start)
                if words.get(pos) != word
            ]
            if not any(missing) and 5 * len(missing) <= len(template_words):
                matches.append(
                    (
                        max(start, 0),
                        template.label,
                        (len(template_words) - len(missing)) / len(template_words),
                    )
                )
    return len(words), sorted(matches)


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)

    def perturb_template(template: LicenseTemplate) -> str:
        words = [
            "other" if rng.random() < 0.1 else word for word in tokenize(template.text)
        ]
        return (
            rng.choice([" ", "-", ",\n"])
            .join(words[rng.choice([0, 0, 1]) : rng.choice([None, None, -1])])
            .title()
        )

    texts = [
        " ".join(
            map(perturb_template, rng.choices(DEFAULT_TEMPLATES, k=rng.randrange(1, 3)))
        )
        for _ in range(150)
    ]
    rows = with_edge_case_rows(list(enumerate([*texts, "all rights", "reserved"])))
    actual = scan_licenses(make_documents_df(spark, rows, "code", "N_WORDS")).collect()
    assert_extra_columns_preserved(actual, "code")
    assert [(row.n_words, row.notices) for row in actual] == [
        brute_force_license_scan(text) for _, text in rows
    ]
    assert sum(notice.score < 1 for row in actual for notice in row.notices) > 5


def test_report_distinguishes_mentions_from_full_notices(spark, tmp_path):
    expected = {
        None: (0, 0, None, None, "", "", 0),
        "Licensed under CC BY-NC 4.0.": (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0", 1),
        "All rights reserved; cc_by, all RIGHTS\nreserved": (
            8,
            3,
            0,
            5,
            "cc-by,reserved",
            "cc-by,reserved",
            1,
        ),
        "Offered under the MIT License": (5, 0, None, None, "", "mit", 0.8),
        "released under the old license mit écc by": (8, 0, None, None, "", "", 0),
        "the " * 300_000
        + "General Public License": (300_003, 1, 300_000, 300_000, "gpl", "gpl", 1),
    }
    report = jobs.license_scan(spark, write_corpus(tmp_path, enumerate(expected)))
    assert [row[1:] for row in sorted(report.collect())] == list(expected.values())


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("blank", "{...}")])
