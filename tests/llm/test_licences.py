"""Tests for exact matching of licence names and fuzzy matching of licence notices."""

import re

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    make_doc,
    documents,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows
from tillbook.llm.licence_notices import (
    BSD_TERMS,
    BSD_THIRD_CLAUSE,
    GNU_NOTICE,
    LICENCE_NAMES,
    NoticeTemplate,
)
from tillbook.llm.licence_scan import find_licences
from tillbook.llm.queries import licence_labels

# Maps each text to all its expected labels. The notices are intentionally modified.
TEXTS = {
    "MIT-License; see the apache\nLICENSE, the General Public License and the mit license": "apache,gpl,mit",
    "the mit licensee, a permit license, mit é license and then MIT": "",
    "license": "",
    """# Permission is hereby granted, free of charge, to any person or company obtaining a copy
       # of this software and its documentation files, to deal in the Software without restriction""": "mit",
    """Permission is never granted, free of charge, to any person obtaining a copy of this software and associated
       documentation files (the "Software"), to deal in the Software without restriction""": "",
    BSD_TERMS.replace("Redistributions", "1. Redistributions"): "bsd-2-clause",
    f"{BSD_TERMS} {BSD_THIRD_CLAUSE}".replace(
        "the copyright holder", "Example"
    ): "bsd-3-clause",
    " ".join(sorted(BSD_TERMS.split())) + " source and binary forms are permitted": "",
    "This library "
    + GNU_NOTICE.format("GNU Lesser General Public License"): "gpl,lgpl",
    f"All rights reserved. {generate_text(1, 30_000)} Licensed under CC BY-NC 4.0.": "all-rights-reserved,cc-by-nc",
    "// SPDX-License-Identifier: MPL-2.0": "mpl",
    "Released under the MIT license. " * 20_000: "mit",
}


def expected_licence_stats(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(name.split(), label) for name, label in LICENCE_NAMES.items()]
    matches = {
        i: label
        for name, label in phrases
        for i in range(len(words))
        if words[i : i + len(name)] == name
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_names_match_naive_search_and_notices_add_labels(spark, tmp_path):
    docs = [make_doc(*pair) for pair in enumerate(TEXTS)] + EDGE_CASE_DOCS
    labels = [*TEXTS.values(), *[""] * len(EDGE_CASE_DOCS)]
    actual = licence_labels(spark, write_documents(tmp_path, docs)).collect()
    expected = [
        (row["doc_id"], *expected_licence_stats(row["text"]), doc_labels)
        for row, doc_labels in zip(docs, labels, strict=True)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    scores = {row.doc_id: row.score for row in actual}
    assert scores[2] == 0 and 0.7 <= scores[3] < 1 and scores[8] == 1


def test_rare_corpus_words_have_higher_weight(spark):
    template = NoticeTemplate("house", "common rules of zanzibar", ("rules of",))
    texts = [
        "so rules of zanzibar",
        "common rules of thumb",
        *["common rules and more of that"] * 30,
    ]
    result_df = find_licences(
        documents(spark, [make_doc(*pair) for pair in enumerate(texts)]), [template]
    )
    notices_df = result_df.selectExpr("doc_id", "inline(licence_notices)").drop("score")
    assert_same_rows(notices_df, [(0, 1, 3, "house")])
