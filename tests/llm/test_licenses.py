"""Test license detection against hand-written cases and brute-force template matching."""

import random
import re

import pytest

from supplymart.llm import queries
from supplymart.llm.license_texts import TEMPLATES
from supplymart.llm.licenses import compute_num_bands, scan_licenses
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    table,
)


def get_shingles(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def contains_template(text, template):
    """Return whether a template-length window of the text contains at least 80% of the template's shingles."""
    text_shingles = get_shingles(text)
    template_shingles = get_shingles(template)
    template_set = set(template_shingles)
    starts = (
        start for start, shingle in enumerate(text_shingles) if shingle in template_set
    )
    return any(
        len(
            template_set.intersection(
                text_shingles[start : start + len(template_shingles)]
            )
        )
        / len(template_set)
        >= 0.8
        for start in starts
    )


def reference_scan_licenses(text, templates):
    return sorted(
        name
        for name, variants in templates.items()
        if any(contains_template(text, template) for template in variants)
    )


def run_license_scan(spark, texts, *scan_args):
    return sorted(
        scan_licenses(documents(spark, texts).coalesce(1), *scan_args).collect()
    )


@pytest.mark.parametrize("likeness", [0.15, 0.5, 0.99])
def test_num_bands_is_minimal_for_target_false_negative_rate(likeness):
    num_bands = compute_num_bands(likeness, 1e-6)
    assert (1 - likeness**2) ** num_bands <= 1e-6 < (1 - likeness**2) ** (num_bands - 1)


def test_distinguishes_similar_templates_at_any_offset(spark):
    cases = [
        (name, template, offset)
        for name, variants in TEMPLATES.items()
        for template in variants
        for offset in range(0, 60, 7)
    ]
    rows = run_license_scan(
        spark,
        [
            f"{generate_text(1, offset)} {template.upper()}\n{generate_text(2, offset % 3 * 40)}"
            for _, template, offset in cases
        ],
    )
    assert [(row.licenses, len(row.matches)) for row in rows] == [
        ([name], 1) for name, _, _ in cases
    ]


def test_corrupted_notices_match_only_at_or_above_containment_threshold(spark):
    # The templates are synthetic, and their copies are deliberately corrupted.
    rng = random.Random(1)
    templates = {
        f"L{words}": [generate_text(words, words, "ab ce di fo gu ha")]
        for words in (3, 7, 12, 20, 33, 64, 150)
    }
    texts = []
    for seed in range(400):
        words = rng.choice(list(templates.values()))[0].split()
        corrupted_words = ["zzz" if rng.random() < 0.06 else word for word in words]
        texts.append(
            " ".join(
                [
                    generate_text(seed, seed % 90),
                    *corrupted_words,
                    generate_text(seed, 30),
                ]
            )
        )
    expected = [reference_scan_licenses(text, templates) for text in texts]
    assert 100 < sum(map(bool, expected)) < 350
    assert [
        row.licenses for row in run_license_scan(spark, texts, templates)
    ] == expected


def test_corpus_scan_matches_brute_force(spark, sample_dir):
    expected = [
        (row["doc_id"], reference_scan_licenses(row["text"], TEMPLATES))
        for row in table(sample_dir, "documents")
    ]
    # The corpus's one-line GPL-3.0 notice also contains most of the GPL-2.0 notice; the scan keeps only the better match.
    expected = [
        (doc_id, [name for name in names if name != "GPL-2.0"])
        for doc_id, names in expected
    ]
    assert_rows(queries.document_licenses(spark, sample_dir).drop("matches"), expected)


def test_match_byte_offsets_are_correct_in_long_text(spark):
    text = f"Ünder nothing. All rights\nreserved! {generate_text(1, 150_000)} Released under the MIT License."
    [_, short_row] = run_license_scan(
        spark, ["an earlier text", text.replace(generate_text(1, 150_000), "")]
    )
    [long_row] = run_license_scan(spark, [text])
    assert [text.encode()[match.start : match.end] for match in long_row.matches] == [
        b"All rights\nreserved",
        b"under the MIT License",
    ]
    assert short_row.matches[0] == long_row.matches[0]


def test_finds_no_licenses_in_edge_case_or_empty_input(spark):
    assert_rows(
        scan_licenses(odd_documents(spark)),
        [(row[0], [], []) for row in EDGE_CASE_ROWS],
    )
    assert scan_licenses(no_documents(spark)).collect() == []


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(no_documents(spark), {"MIT": ["MIT License"]})
