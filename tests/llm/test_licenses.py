import re

import pytest

from pitwall.llm import licenses
from tests.llm.docs import documents


def plain_dice(passage, template):
    words = re.sub(r"[\W_]+", " ", passage.lower()).split()
    known = re.sub(r"[\W_]+", " ", template.lower()).split()
    pairs, other = list(zip(words, words[1:])), set(zip(known, known[1:]))
    return 2 * len(set(pairs) & other) / max(1, len(pairs) + len(other))


@pytest.mark.parametrize("templates", [licenses.TEMPLATES, [t for t in licenses.full_text_sentences() if len(t[1].split()) < 14]],
                         ids=["notices", "sentences"])
def test_notices_match_comparing_every_template(spark, templates):
    lines = [*[text for _, text, _ in templates[::9]], "Licensed under CC BY-SA 3.0", "SPDX-License-Identifier: GPL-2.0-only",
             "Licensed under the Apache License, Version 2.0.", "LICENSED under -- the Apache license version 2.0",
             "Released under the MIT License.", "released under the BSD license", "some other line", "", "MIT", "a a a a a",
             "x y This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."]
    texts = [f"first line\n{line}\nlast" for line in lines]
    found = licenses.license_notices(documents(spark, list(enumerate(texts))), templates)
    got = {(r.doc_id, r.license, round(r.dice, 9)) for r in found.collect()}
    want = {}
    for i, text in enumerate(texts):
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        runs = [" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 2, len(words) + 1)]
        for name, template, telling in templates:
            told = set().union(*[zip(w, w[1:]) for w in (re.sub(r"[\W_]+", " ", t.lower()).split() for t in telling.split(";"))])
            dice = max((plain_dice(run, template) for run in runs if told <= set(zip(run.split(), run.split()[1:]))), default=0)
            if dice >= licenses.LEAST:
                want[i, name] = max(dice, want.get((i, name), 0))
    want = {(*k, round(v, 9)) for k, v in want.items()}
    assert got == want and {i for i, *_ in got} >= set(range(len(templates[::9])))


def test_notices_within_other_text(spark):
    header = ("# Reads tables.\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of "
              "the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
              "# (at your option) any later version.\n# See the manual for more.")
    rows = documents(spark, [(1, "This project is released under the MIT License."),
                             (2, "Copyright 2020 Jane Doe. Released under the MIT License."), (3, header),
                             (4, "word " * 500 + "licensed under CC BY-SA 4.0 " + "word " * 500),
                             (5, "It was released under the name of a licence.")])
    found = {(r.doc_id, r.license, r.passage) for r in licenses.license_notices(rows).collect() if r.doc_id != 3}
    assert found == {(1, "MIT", "released under the mit license"), (2, "MIT", "released under the mit license"),
                     (4, "CC-BY-SA-4.0", "licensed under cc by sa 4 0")}
    assert [r.license for r in licenses.license_notices(rows.where("doc_id = 3")).collect()] == ["GPL-3.0"]


def test_wrapped_notice_and_odd_rows(spark):
    notice = next(text for name, text, _ in licenses.TEMPLATES if name == "BSD" and len(text) > 50).replace(" with", "\nwith").replace(" are", "\nare")
    rows = documents(spark, [(1, f"prose\n\n{notice}\n\nmore prose"), (2, None), (3, ""), (4, "word " * 300_000),
                             (5, "Released under the MIT License."), (5, "Released under the MIT License.")])
    found = [(r.doc_id, r.license) for r in licenses.license_notices(rows).collect()]
    assert sorted(found) == [(1, "BSD"), (5, "MIT")]
    assert licenses.license_notices(rows.limit(0)).count() == 0


def test_reserved_rights_and_full_texts(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           'documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation '
           "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and "
           "to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:")
    apache = ("Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
              "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
              "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or "
              "Object form.")
    gpl = 'A "covered work" means either the unmodified Program\nor a work based on the Program.'
    rows = documents(spark, [(1, "Copyright 2020 Jane Doe. All rights reserved."), (2, mit), (3, apache), (4, gpl)])
    found = sorted((r.doc_id, r.license) for r in licenses.license_notices(rows).collect())
    assert found == [(1, "All-Rights-Reserved"), (2, "MIT"), (3, "Apache-2.0"), (4, "GPL-3.0")]


def test_names_and_versions_decide_between_notices_worded_alike(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
           "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {"GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
             "AGPL-3.0": gnu.format("Affero General Public License", 3), "LGPL-2.1": gnu.format("Lesser General Public License", 2.1),
             "BSD": "Licensed under the BSD License.", "MIT": "SPDX-License-Identifier: MIT", "CC-BY-3.0": "Licensed under CC BY 3.0.",
             "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.", "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0"}
    found = licenses.license_notices(documents(spark, list(enumerate(texts.values())))).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == list(enumerate(texts))
