import random
import re

import pytest

from junctura.llm.jobs import license_scan
from junctura.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from junctura.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    write_documents,
)


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_finds_every_occurrence_of_base_phrases(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "cc by nc",
        "CC-BY",
        "nc",
        "under the MIT",
        "the mit license",
        "License",
        "é",
    ]
    fragments += ["Apache License, Version", "2.0"]
    texts = (
        EDGE_CASE_TEXTS
        + ["cc by nc " * 40, "cc by ncé"]
        + [" ".join(rng.choices(fragments, k=n % 25)) for n in range(150)]
    )
    expected = []
    for words in map(plain_words, texts):
        matches = [
            (start, phrase.label)
            for phrase in BASE_PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.text.split())] == phrase.text.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    result_df = license_scan(spark, write_documents(tmp_path, texts))
    assert (
        collect_by_doc_id(
            result_df, "n_words", "n_base", "first_word", "last_word", "base_labels"
        )
        == expected
    )


def test_matches_notices_despite_inserted_and_deleted_words(spark):
    notices = {template.label: template.text for template in LICENSE_NOTICES}
    reworded = (
        notices["mit"]
        .replace("any person", "absolutely any kind of person")
        .replace(" and associated", "")
    )
    fragmented = " and then a very long aside about other things ".join(
        notices["mit"].split(", ")
    )
    texts = [
        f"Intro. {reworded}",
        notices["gpl-2"],
        notices["gpl-3"].replace("GNU", "GNU Lesser"),
        fragmented,
    ]
    spans = collect_by_doc_id(
        scan_licenses(documents(spark, [*texts, f"{notices['bsd']}. " * 2])), "spans"
    )
    assert [[span["label"] for span in doc_spans] for doc_spans in spans] == [
        ["mit"],
        ["gpl-2"],
        ["lgpl"],
        [],
        ["bsd", "bsd"],
    ]
    assert (spans[0][0]["first_word"], spans[0][0]["last_word"]) == (
        1,
        len(plain_words(reworded)),
    )
    assert 0.7 <= spans[0][0]["score"] < spans[1][0]["score"] == 1


def test_rejects_template_shorter_than_ngram(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(
            documents(spark, ["text"]), [LicenseTemplate("mit", "MIT license")]
        )


def test_labels_license_identifiers_and_agpl_notice(spark, tmp_path):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0": "gpl-2",
        "license = GPL-3.0-or-later": "gpl-3",
        "SPDX-License-Identifier: LGPL-2.1-only OR MPL-2.0": "lgpl,mpl-2",
        "SPDX-License-Identifier: ISC": "isc",
        "a Creative Commons Attribution-NoDerivatives license": "cc-by-nd",
        next(
            template.text for template in LICENSE_NOTICES if template.label == "agpl-3"
        ): "agpl-3",
        "the ISC runs Apache 2.0 on Linux 2.0": "",
    }
    assert collect_by_doc_id(
        license_scan(spark, write_documents(tmp_path, expected)), "labels"
    ) == list(expected.values())
