"""Licence notices in documents, found by the overlap of word pairs with known notices.

A notice may stand anywhere: alone, within a sentence, or wrapped over the lines of a comment.  Texts and
templates are lower-cased and reduced to words, and every run of words is compared with every template by
the Dice coefficient, twice the number of shared word pairs over the number of pairs on both sides (a pair
that a passage repeats is shared once).  A coefficient of ``least`` is out of reach unless a text has most
of a template's pairs close together, so only few templates and places are left to compare, and none that
could match is lost.  Templates are part of the plan, so texts are neither joined nor shuffled.

Licences whose notices differ in a name or a version number only are told apart by these words: a passage counts for
a template only if it has them.

Templates are short notices, lines with a licence's identifier, and the sentences of the full texts of Apache-2.0, BSD, CC0-1.0, GPL-2.0, GPL-3.0,
LGPL-2.1, LGPL-3.0, MIT and MPL-2.0.  Sentences that several of these texts share don't tell which one it is
and are left out.

Defined results: null and empty texts have no notices; a licence that a document names several times is
reported once, by its closest passage (of equals the first in alphabetical order); rows that share an id
count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST = 0.8

#: GNU licences: name, wording and versions.
GNU = [("GPL", "GNU General Public License", ("2", "3")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
       ("AGPL", "GNU Affero General Public License", ("3",))]
CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Licences by their identifiers in source headers.
SPDX = ("AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")


def _notices() -> list[tuple[str, str, str]]:
    """Licence, wording of a notice, and those of its words that tell the licence from others worded alike (``;`` between runs)."""
    found = [
        ("All-Rights-Reserved", "All rights reserved.", ""),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "version 2.0"),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                       "in compliance with the License.", "version 2.0"),
        ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met", "")]
    for name in ("BSD", "MIT"):
        found += [(name, f"{granted} under the {name} License.", f"{name} License") for granted in ("Licensed", "Released")]
    for name, wording, versions in GNU:
        for version in versions:
            license_, telling = f"{name}-{float(version)}", f"{wording.removesuffix(' Public License')}; version {version}"
            found += [(license_, f"This work is licensed under the {wording}, version {version}.", telling),
                      (license_, f"This program is free software: you can redistribute it and/or modify it under the terms of the {wording} "
                                 f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
                                 "option) any later version.", telling)]
    found += [(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.", f"CC {kind} {version}")
              for kind in CC_KINDS for version in CC_VERSIONS]
    found += [(name, f"SPDX-License-Identifier: {name}", f"Identifier {name}") for name in SPDX]
    return found


TEMPLATES = _notices()

_WORD = r"[\p{L}\p{N}]+"


def full_text_sentences() -> list[tuple[str, str, str]]:
    """Templates of the sentences of ten words or more that tell a full licence text from the others."""
    lines = Path(__file__).with_name("license_sentences.tsv").read_text(encoding="utf-8").splitlines()
    return [(name, sentence, "") for name, sentence in (line.split("\t") for line in lines)]


def _words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _word_pairs(text: str) -> set[str]:
    words = _words(text)
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def _pairs(words: Column) -> Column:
    """Pairs of neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def _shared(pairs: Column, others: Column) -> Column:
    return F.size(F.array_intersect(pairs, others))


def license_notices(docs: DataFrame, templates: Sequence[tuple[str, str, str]] | None = None,
                    least: float = LEAST) -> DataFrame:
    """``doc_id``, ``license``, ``dice``, and ``passage``, the words found, for every licence in a document.

    ``templates`` defaults to the notices and the sentences of the full texts.
    """
    templates = [*TEMPLATES, *full_text_sentences()] if templates is None else templates
    # With s of a template's p pairs in a passage of n >= s pairs, 2 * s / (n + p) >= least bounds both s and n.
    ratio = least / (2 - least)
    known = [{"license": name, "pairs": pairs, "fewest": math.ceil(len(pairs) * ratio - 1e-9),
              "most": math.floor(len(pairs) / ratio + 1e-9), "telling": sorted(set().union(*map(_word_pairs, telling.split(";"))))}
             for name, text, telling in templates if (pairs := sorted(_word_pairs(text)))]
    listed = F.from_json(F.lit(json.dumps(known)), "array<struct<license string, pairs array<string>, fewest int, most int, telling array<string>>>")
    # Parsed as one text, since thousands of literals take seconds one by one; words hold no quotes.
    vocabulary = ", ".join(f"'{pair}'" for pair in sorted({pair for t in known for pair in t["pairs"]}))

    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))
    paired = docs.select("doc_id", words.alias("words")).select("doc_id", _pairs(F.col("words")).alias("pairs"))
    met = paired.withColumn("met", F.expr(f"array_distinct(filter(pairs, p -> p IN ({vocabulary})))"))
    likely = F.when(F.size("met") >= min(t["fewest"] for t in known),
                    F.filter(listed, lambda t: _shared(t["pairs"], F.col("met")) >= t["fewest"]))
    near = met.select("doc_id", "pairs", F.explode(likely).alias("t"))

    template = F.col("t.pairs")
    from_here = F.transform("pairs", lambda p, i: F.when(F.array_contains(template, p), F.slice("pairs", i + 1, F.col("t.most"))))
    windows = near.select("doc_id", "t", F.explode(F.filter(from_here, lambda w: (
        _shared(w, template) >= F.col("t.fewest")) & (F.size(F.array_except("t.telling", w)) == 0))).alias("window"))
    # A passage grows closer only where it reaches another of the template's pairs, the k-th at its n-th pair.  Of equals
    # the shortest stays, which is the first in alphabetical order.
    reached = F.array_sort(F.filter(F.transform(template, lambda p: F.array_position("window", p)), lambda n: n > 0))
    ends = F.transform(reached, lambda n, k: F.struct((-2.0 * (k + 1) / (n + F.size(template))).alias("less"),
                                                      n.cast("int").alias("size")))
    told = F.coalesce(F.array_max(F.transform("t.telling", lambda p: F.array_position("window", p))), F.lit(0))
    found = windows.select("doc_id", "t.license", "window", F.array_min(F.filter(ends, lambda e: e["size"] >= told)).alias("end")).where(F.col("end.less") <= -least)
    passage = F.concat_ws(" ", F.transform(F.slice("window", 1, F.col("end.size") - 1), lambda p: F.substring_index(p, " ", 1)),
                          F.element_at("window", F.col("end.size")))
    return (found.groupBy("doc_id", "license").agg(F.min(F.struct("end.less", passage.alias("passage"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.less")).alias("dice"), "best.passage"))


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every whole text of ``documents``."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
