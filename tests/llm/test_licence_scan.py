"""Test the licence classifier on held-out text. The notices and copyright holders are fictional."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
)
from tripmill.llm.licence_model import (
    tokenize_paragraph,
    train_licence_model,
    hash_ngrams,
)
from tripmill.llm.licence_scan import scan_licences

NOTICES = {
    "Copyright 2021 Ann Example. Licensed under the Apache Licence, version 2.0": "apache",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "This project is released under the MIT licence; see the file COPYING.": "mit",
    "PERMISSION IS HEREBY GRANTED, free of charge, to any person obtaining a copy of this software and its "
    "associated documentation files, to deal in it without restriction": "mit",
    "This work is licensed under the GNU General Public License, version 2.": "gpl",
    "Widget is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License.": "agpl",
    "Code licensed under the BSD 2-Clause License": "bsd",
    "Photo by Bo Example, licensed under CC BY-SA 3.0": "cc-by-sa",
    "This article is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Content licensed under CC BY-NC 3.0.": "cc-by-nc",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "© 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "This map is dedicated to the public domain.": "public-domain",
    f"{generate_text(300, 1)} Released under the MIT License. {generate_text(300, 2)}": "mit",
}

NON_LICENCE_TEXTS = [
    "My driving license expired under the old rules.",
    "The general public has rights, and all of them matter.",
    "Apache helicopters were released from duty.",
    "She studied at MIT and works on free software.",
    "Licensed under the Example Community Terms.",
    "SPDX-License-Identifier: Unicode-TOU",
    generate_text(20_000, "long"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(
        documents(
            spark,
            {seed: f"{generate_text(seed, seed)} of the" for seed in range(1, 200)},
        )
    )


def test_classifies_unseen_notices_without_false_positives(spark, model, as_if_large):
    texts = [
        f"{generate_text(40, i)}\n\n{text}\n{generate_text(9, 0)}"
        for i, text in enumerate([*NOTICES, *NON_LICENCE_TEXTS])
    ]
    result = scan_licences(
        add_edge_cases(documents(spark, dict(enumerate([*texts, *EDGE_CASE_TEXTS])))),
        model,
    )
    expected = {doc_id: (2, family) for doc_id, family in enumerate(NOTICES.values())}
    assert collect_by_id(result.filter("confirmed"), "paragraph", "family") == expected


def test_probabilities_match_coefficients_and_confirmation_requires_template_match(
    spark, model
):
    docs = documents(
        spark,
        {
            1: "Licensed under the Apache License, Version 2.0.",
            2: "GNU Affero General Public",
        },
    )
    predictions = collect_by_id(
        scan_licences(docs, model, min_probability=0),
        "family",
        "probability",
        "confirmed",
    )
    for doc_id, ngrams in collect_rows(
        docs.select("doc_id", hash_ngrams(tokenize_paragraph(F.col("text"))))
    ):
        exp_logits = np.exp(
            np.sum(
                [model.intercepts, *[model.weights[ngram] for ngram in set(ngrams)]],
                axis=0,
            )
        )
        assert predictions[doc_id] == (
            model.classes[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum()),
            doc_id == 1,
        )


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licences(no_documents).collect() == []
