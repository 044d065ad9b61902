import numpy as np
import pytest
from pyspark.sql import functions as F

from rubricate.llm import licence_texts
from rubricate.llm.licences import main_licence, train
from tests.llm.corpora import (
    make_edge_case_rows,
    make_edge_case_df,
    generate_text,
    table,
)

# Synthetic notices with wording that does not appear in the classifier's training data.
HELD_OUT_NOTICES = {
    "This project is licensed under the MIT licence; see the file COPYING.": "MIT",
    "All code here is released under the Apache License, Version 2.0, by its authors.": "Apache",
    "Copyright 2011 Nobody. Distributed under the terms of the GNU General Public License.": "GPL",
    "Our library is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Content is available under CC BY-SA 3.0.": "CC-BY-SA",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "(c) 1999 Nobody Ltd. ALL RIGHTS RESERVED": "Proprietary",
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this "
    'software and associated\ndocumentation files (the "Software"), to deal in the Software.': "MIT",
    "Licensed under the Zorblax Community License.": "unknown",
    "This work is licensed under the Quux Public License, version 3.": "unknown",
    "SPDX-License-Identifier: ISC": "unknown",
    "SPDX-License-Identifier: WTFPL": "unknown",
    "# SPDX-License-Identifier: EPL-2.0": "unknown",
    "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without "
    "fee is hereby granted, provided that this notice appears in all copies.": "unknown",
    "Not licensed under the MIT License": "unknown",
    "This work isn't licensed under the Apache License, Version 2.0.": "unknown",
    "Released under the MIT License, for non-commercial use only.": "unknown",
    "Licensed under the MIT License and the Mozilla Public License.": "unknown",
    "His fishing license expired while he was teaching at MIT.": None,
    "The public has a general right to know.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return train(table(spark, [(n, generate_text(n, 5 + n % 40)) for n in range(300)]))


def scan(docs_df, model):
    notices = model.scan(F.col("text"))
    return (
        docs_df.select("doc_id", main_licence(notices), notices)
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_held_out_notices_by_family(spark, model):
    texts = [
        f"{generate_text(n, 40)}\n{notice}\n\n{generate_text(-n, 40)}"
        for n, notice in enumerate(HELD_OUT_NOTICES)
    ]
    results = scan(table(spark, list(enumerate(texts))), model)
    assert (
        dict(zip(HELD_OUT_NOTICES, (licence for _, licence, _ in results)))
        == HELD_OUT_NOTICES
    )
    assert {notice.paragraph for _, _, notices in results for notice in notices} == {1}


def test_creative_commons_full_names_never_map_to_more_permissive_family(spark, model):
    family_by_suffix = {
        "": "CC-BY",
        "-ShareAlike": "CC-BY-SA",
        "-NoDerivs": "CC-BY-ND",
        "-NonCommercial": "CC-BY-NC",
        "-NonCommercial-ShareAlike": "CC-BY-NC-SA",
        " Non-Commercial Share Alike": "CC-BY-NC-SA",
        "-NonCommercial-NoDerivatives": "CC-BY-NC-ND",
        "-Noncommercial-No Derivative Works": "CC-BY-NC-ND",
    }
    template = "All is licensed under a Creative Commons Attribution{} 4.0 International Licence."
    results = scan(
        table(spark, list(enumerate(map(template.format, family_by_suffix)))), model
    )
    assert (
        dict(zip(family_by_suffix, (licence for _, licence, _ in results)))
        == family_by_suffix
    )


def test_reports_all_adjacent_notices_and_selects_most_restrictive(spark, model):
    text = "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: GPL-3.0\nLicense: CC0"
    expected = ["MIT", "GPL", "Public-Domain"]
    [(_, licence, notices)] = scan(table(spark, [(1, text)]), model)
    assert (licence, [notice.family for notice in notices]) == ("GPL", expected)


def test_probabilities_match_reference_dense_softmax(model):
    for paragraph, actual in zip(
        HELD_OUT_NOTICES, model.probabilities(list(HELD_OUT_NOTICES)).T
    ):
        features = np.isin(
            model.vocabulary.ngrams, model.vocabulary.all_ngrams([paragraph])[1]
        )
        exp_logits = np.exp(model.weights @ np.append(features, 1))
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_classifies_every_licence_template(spark, model):
    expected = [
        (text, family)
        for family, templates in licence_texts.templates().items()
        for text in templates
    ]
    results = scan(
        table(spark, [(n, text) for n, (text, _) in enumerate(expected)]), model
    )
    assert [
        (text, licence) for (text, _), (_, licence, _) in zip(expected, results)
    ] == expected


def test_licence_grant_at_end_of_document_overrides_all_rights_reserved(spark, model):
    text = f"All rights reserved.\n{generate_text(1, 50_000)}\nReleased under the MIT License."
    [(_, licence, notices)] = scan(table(spark, [(1, text)]), model)
    assert (licence, [notice.family for notice in notices]) == (
        "MIT",
        ["Proprietary", "MIT"],
    )


def test_training_does_not_truncate_sampled_paragraphs(spark):
    suffix = "free software version"
    docs_df = table(
        spark, [(n, f"{generate_text(n, 100)} {suffix}") for n in range(30)]
    )
    vocabulary = train(docs_df).vocabulary
    assert set(vocabulary.all_ngrams([suffix])[1]) <= set(vocabulary.ngrams)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_df(spark)
    assert [row[1:] for row in scan(docs_df, train(docs_df))] == [(None, [])] * len(
        make_edge_case_rows()
    )
