"""Licence of every file: headers and licence files compared with templates, then inherited by folder.

Whole licence files, comments, paragraphs and single lines that speak of licences become
weighted term vectors (TF-IDF over words). They are compared by cosine with full licence
texts, standard headers and short notices. A file without a notice takes the licence of the
nearest folder above it that has a licence file. A file that states terms of its own, but
none that are known here, inherits nothing: its licence is "unknown", so restricted text
never passes as permissive. The same holds below a licence file with unknown terms.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.storage import stored

# Notices as files carry them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# A notice without a version number gives an identifier without one.
for _short, _long in CREATIVE_COMMONS.items():
    for _version, _scope in (("", ""), (" 1.0", " Generic"), (" 2.0", " Generic"), (" 2.5", " Generic"), (" 3.0", " Unported"), (" 4.0", " International")):
        _name = f"CC-{_short}{_version.replace(' ', '-')}"
        TEMPLATES += [(_name, f"CC {_short}{_version}"), (_name, f"Licensed under CC {_short}{_version}."), (_name, f"This work is licensed under a Creative Commons {_long}{_version}{_scope} License.")]
_LATER = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
_REST = " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}; if not, see <https://www.gnu.org/licenses/>."
for _name, _what, _long, _version in (
    ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"), ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"), ("AGPL-3.0", "program", "Affero General Public License", "3"),
):
    TEMPLATES += [(_name, _LATER.format(_what, _long, _version)), (_name, (_LATER + _REST).format(_what, _long, _version)), (_name, f"GNU {_long} Version {_version}")]
TEMPLATES += [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
TEMPLATES += [(_file.name.removesuffix(".txt"), _file.read_text("utf-8")) for _file in sorted(package_files(__package__).joinpath("license_texts").iterdir(), key=lambda one: one.name) if _file.name.endswith(".txt")]
# The Affero text is that of GPL-3.0 under its own name, but for one section.
TEMPLATES += [("AGPL-3.0", re.sub("(?i)GNU General", "GNU Affero General", _text)) for _name, _text in TEMPLATES if _name == "GPL-3.0" and len(_text) > 10_000]
NOTICE = r"(?i)licen[sc]e|copyright|permission\s+(?:is\s+hereby|to\s+use)|redistribution\s+and\s+use|creative commons|\bCC[ -]BY\b"
# Words that set terms, unlike a mere mention of licences or the name of an owner.
TERMS = (
    r"(?is)\b(?:under|terms|conditions|governed|subject to|see|version|agreement|identifier)\b.{0,80}?\blicen[sc]e|\blicen[sc]es?\b.{0,80}?\b(?:terms|conditions|version|agreement|v?[0-9]+\.[0-9])"
    r"|\blicen[sc]ed (?:under|for|to|by|only)\b|\blicen[sc]e *[:=]|all rights reserved|permission\s+(?:is\s+hereby|to\s+use)|redistribution\s+and\s+use|creative commons|\bCC[ -]BY\b|\bproprietary and confidential"
)
UNKNOWN = "unknown"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
# Of these, the ones that hold licence texts and nothing else.
LICENSE_TEXT = r"(?i)(^|/)(licen[sc]es?|copying)([-_.](?![^/]*\.(?:c|cc|cpp|h|py|js|ts|java|go|rs|rb|json|ya?ml|xml|html|css)$)(?!(?:c|cc|cpp|h|py|js|ts|java|go|rs|rb|json|ya?ml|xml|html|css)$)[^/]*)?$"
SIMILARITY = 0.6  # least similarity of single lines
BLOCK_SIMILARITY = 0.8  # and of longer texts: different licences share much of their wording
WHOLE, COMMENT, REST, PARAGRAPH, LINE, NO_MATCH = range(6)
OWNER = r"(?im)^.*(?:copyright\s*(?:\(c\)|\u00a9|[0-9]{4})|all rights reserved).*$"
TERM = r"[\p{L}\p{N}]+(?:\.[0-9]+)*+"


def _template_terms(templates: list[tuple[str, str]]) -> tuple[list[tuple], float]:
    """``term, idf, patterns`` of every term of the templates, and the idf of other terms."""
    counts = [Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower())) for _, text in templates]
    spread = Counter(term for terms in counts for term in terms)
    idf = {term: math.log(len(templates) / n) + 1 for term, n in spread.items()}
    patterns = defaultdict(list)
    for k, ((name, _), terms) in enumerate(zip(templates, counts)):
        weights = {term: (1 + math.log(n)) * idf[term] for term, n in terms.items()}
        norm = math.sqrt(sum(weight**2 for weight in weights.values()))
        for term, weight in weights.items():
            patterns[term].append((k, name, weight / norm))
    return [(term, idf[term], found) for term, found in patterns.items()], math.log(len(templates)) + 1


def match_notices(spark: SparkSession, blocks: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``key, license, similarity``: the closest template of each distinct ``key, block``.
    Equal similarities go to the first licence by name."""
    rows, unseen = _template_terms(templates)
    known = F.broadcast(spark.createDataFrame(rows, "term string, idf double, patterns array<struct<template:int,license:string,weight:double>>"))
    terms = blocks.dropDuplicates(["key"]).select("key", F.explode(F.regexp_extract_all(F.lower("block"), F.lit(TERM), F.lit(0))).alias("term"))
    weighed = terms.groupBy("key", "term").agg(F.count(F.lit(1)).alias("uses")).join(known, "term", "left").select(
        "key", "patterns", ((1 + F.log("uses")) * F.coalesce("idf", F.lit(unseen))).alias("weight"))
    norms = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    products = weighed.select("key", "weight", F.explode("patterns").alias("one")).groupBy("key", "one.template", "one.license").agg(F.sum(F.col("weight") * F.col("one.weight")).alias("product"))
    best = products.join(norms, "key").groupBy("key").agg(F.min(F.struct((-F.round(F.col("product") / F.col("norm"), 9)).alias("distance"), "license")).alias("best"))
    return best.select("key", "best.license", (-F.col("best.distance")).alias("similarity"))


def _blocks(path: Column, text: Column) -> Column:
    """``level, block`` of every part of a text that may be a licence or a notice."""
    # A paragraph ends at a line without letters and digits, such as an empty comment line.
    paragraphs = F.split(text, r"(?>\R)[^\p{L}\p{N}\r\n]*+(?=\R)")
    enclosed = F.transform(F.split(text, r"\*/|-->|\"\"\"|'''"), lambda part: F.regexp_replace(part, r"(?s)\A.*(?:/\*|<!--)", ""))
    marked = F.split(text, r"(?m)^[ \t]*+(?!#|//|--|;|%|\*|dnl|[\r\n]|\z)[^\r\n]+")
    first = F.array_position(F.transform(paragraphs, lambda part: part.rlike(NOTICE)), True)
    rest = F.when(first > 0, F.array_join(F.slice(paragraphs, F.greatest(first, F.lit(1)).cast("int"), F.size(paragraphs)), "\n"))
    none = F.array().cast("array<string>")
    parts = {
        WHOLE: F.when(path.rlike(LICENSE_FILE), F.array(text)).otherwise(none), COMMENT: F.concat(F.when(F.size(enclosed) > 1, enclosed).otherwise(none), marked),
        REST: F.array(rest), PARAGRAPH: paragraphs, LINE: F.split(text, r"\R"),
    }
    def told(level: int, found: Column) -> Column:
        found = F.filter(found, lambda part: part.rlike(NOTICE))
        return F.transform(found, lambda part: F.struct(F.lit(level).alias("level"), F.trim(part if level == LINE else F.regexp_replace(part, OWNER, "")).alias("block")))
    return F.array_distinct(F.concat(*[told(level, found) for level, found in parts.items()]))


def scan_licenses(files: DataFrame, *, path: str = "path", text: str = "text", carry: list[str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``file`` (a struct of the columns ``carry``, all by default), ``license``, ``origin``
    and ``similarity``: one row for each file.

    ``origin`` is ``notice`` for a file with its own notice, ``folder`` for an inherited
    licence, else null like the licence. Terms that match no template give the licence
    ``unknown`` without a similarity. Of several notices the most complete counts, then the
    closest, then the first by name. Null or empty texts have no notice; files with a null path inherit
    nothing. Equal blocks and equal folders are looked up once, however many files share them.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    has_terms = content.rlike(TERMS) | (F.coalesce(F.col(path).rlike(LICENSE_TEXT), F.lit(False)) & content.rlike(r"\p{L}"))
    source = stored(
        files.select(
            F.struct(*[F.col(f"`{c}`") for c in carry or files.columns]).alias("file"), F.col(path).alias("path"),
            F.when(content.rlike(NOTICE), _blocks(F.col(path), content)).alias("blocks"), has_terms.alias("has_terms"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "license-blocks",
    )
    blocks = source.select("row", F.explode("blocks").alias("one")).select("row", "one.level", "one.block", F.sha2("one.block", 256).alias("key"))
    notices = match_notices(files.sparkSession, blocks.select("key", "block"), templates or TEMPLATES)
    close = F.col("similarity") >= F.when(F.col("level") == LINE, SIMILARITY).otherwise(BLOCK_SIMILARITY)
    best = F.min(F.struct("level", (-F.col("similarity")).alias("distance"), "license")).alias("own")
    scanned = source.join(blocks.select("row", "level", "key").join(notices, "key").where(close).groupBy("row").agg(best), "row", "left")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    unknown = F.when(F.col("has_terms"), F.struct(F.lit(NO_MATCH).alias("level"), F.lit(0.0).alias("distance"), F.lit(UNKNOWN).alias("license")))
    scanned = stored(scanned.select("file", "path", folder.alias("folder"), F.coalesce("own", unknown).alias("own")), "licenses")

    licensed = scanned.where(F.col("path").rlike(LICENSE_FILE)).where("own is not null").groupBy(F.col("folder").alias("above")).agg(F.min("own").alias("inherited"))
    parts = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/")))
    nearest = (
        scanned.select("folder").where("folder is not null").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above").groupBy("folder").agg(F.max_by("inherited", F.length("above")).alias("inherited"))
    )
    result = F.coalesce("own", "inherited")
    return scanned.join(nearest, "folder", "left").select(
        "file", result["license"].alias("license"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "folder").alias("origin"),
        F.when(result["license"] != UNKNOWN, -result["distance"]).alias("similarity"),
    )
