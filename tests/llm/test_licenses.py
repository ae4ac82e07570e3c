"""Tests for license scanning against a brute-force search of every window for every template."""

import random
import re

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    read_sample_rows,
    generate_sentence,
    with_conflicting_columns,
)
from wireloom.llm import queries
from wireloom.llm.license_templates import LICENSE_EXCERPTS, TEMPLATES
from wireloom.llm.licenses import ROWS_PER_BAND, min_bands_required, scan_licenses


def best_containment(template, words):
    shingle_size = min(5, len(template))
    template_shingles, doc_shingles = (
        list(zip(*(tokens[i:] for i in range(shingle_size))))
        for tokens in (template, words)
    )
    window_size, template_shingles = len(template_shingles) * 5 // 4, set(
        template_shingles
    )
    overlaps = (
        len(template_shingles.intersection(doc_shingles[i : i + window_size]))
        for i, s in enumerate(doc_shingles)
        if s in template_shingles
    )
    return max(overlaps, default=0) / len(template_shingles)


def names(result_df):
    return {
        row.doc_id: [match.license for match in row.licenses]
        for row in result_df.collect()
    }


def test_band_count_is_minimal_for_target_miss_probability():
    for similarity in (0.1, 0.3, 0.5):
        band_miss_prob = 1 - similarity**ROWS_PER_BAND
        n_bands = min_bands_required(similarity, 1e-6)
        assert band_miss_prob**n_bands <= 1e-6 < band_miss_prob ** (n_bands - 1)


def test_scan_matches_brute_force(spark):
    rng = random.Random(0)
    templates = {f"terms-{n}": generate_words(n, n) for n in (3, 6, 17, 31, 60, 130)}
    texts = [
        [
            *generate_words(1000 + n, rng.randrange(300)),
            *apply_random_edits(template, n, n % 7),
            *generate_words(2000 + n, n % 3),
        ]
        for n, template in enumerate(list(templates.values()) * 14)
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    result_df = scan_licenses(
        docs_df, [(name, " ".join(template)) for name, template in templates.items()]
    )

    expected = {
        (doc_id, name): containment
        for doc_id, words in enumerate(texts)
        for name, template in templates.items()
        if (containment := best_containment(template, words)) >= 0.75
    }
    assert 20 < len(expected) < len(texts)
    assert {
        (r.doc_id, m.license): m.containment
        for r in result_df.collect()
        for m in r.licenses
    } == expected


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_sentence(n, n)}\n{text.upper()} zzz"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = names(scan_licenses(create_documents_df(spark, enumerate(texts))))
    assert actual == {n: [name] for n, (name, _) in enumerate(TEMPLATES)}


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_sentence(0, 100_000)} {LICENSE_EXCERPTS['MIT']}"
    rows = [(1, None), (2, ""), (3, long_text), (4, "all rights")]
    rows += [(None, "All rights reserved. " * 50)] * 2
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "licenses")
    result_df = scan_licenses(docs_df)
    assert names(result_df) == {
        1: [],
        2: [],
        3: ["MIT"],
        4: [],
        None: ["all-rights-reserved"],
    }
    assert (
        result_df.count() == 6
        and result_df.filter("doc_id = 3").first().licenses[0].first_word == 100_000
    )
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_query_finds_all_license_notices_in_sample(spark, small_dir):
    license_patterns = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "Public License, version 3",
        "MIT": "MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    expected = {
        row["doc_id"]: [
            name
            for name, pattern in license_patterns.items()
            if re.search(pattern, row["text"])
        ]
        for row in read_sample_rows(small_dir, "documents")
    }
    assert (
        any(expected.values())
        and names(queries.document_licenses(spark, small_dir)) == expected
    )
