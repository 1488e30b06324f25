"""Licences of files: by likeness to known texts and notices, or inherited from the nearest directory above.

Licence files and the comments that files begin with are compared whole with licence texts, and lines and
paragraphs that speak of a licence with the wording of notices, by the cosine of their TF-IDF vectors,
kept sparse as rows of words. Licences of one family differ in few words, so only those whose name, version
and variant a text states are compared with it. A licence file also covers its directory and everything
below; a file without a notice of its own takes the licence of the nearest such directory, found by joining
the paths above it. All steps are DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = r"licen[cs]e[^0-9]{0,90}"
_V = r"(version |v ?)?"
_CC = r"\b(cc|creative commons) (by|attribution)"
_FOUR = r" (version |v ?)?4(\.0)?\b"


def _gnu(name: str, short: str, version: str) -> str:
    number = version.replace(".0", r"(\.0)?").replace("2.1", r"2\.1") + r"(?![.0-9])"
    return rf"\bgnu {name}general public {_GNU}\b{_V}{number}|\b{short} ?{_V}{number}"


#: SPDX identifiers: names of the licence in notices, and what a notice of it says, in lower case without signs.
NOTICES = {
    "Apache-2.0": (["Apache License, Version 2.0"], rf"\bapache (software )?(licen[cs]e )?{_V}2(\.0)?\b"),
    "MIT": (["MIT License"], r"\b(mit|expat) licen[cs]e|\blicen[cs]ed? (under )?(the )?mit\b"),
    "ISC": (["ISC License"], r"\bisc licen[cs]e|\blicen[cs]ed? (under )?(the )?isc\b"),
    "GPL-1.0": (["GNU General Public License, version 1", "GPLv1"], _gnu("", "gpl", "1.0")),
    "GPL-2.0": (["GNU General Public License, version 2", "GPLv2"], _gnu("", "gpl", "2.0")),
    "GPL-3.0": (["GNU General Public License, version 3", "GPLv3"], _gnu("", "gpl", "3.0")),
    "LGPL-2.0": (["GNU Library General Public License, version 2", "LGPLv2"], _gnu("(lesser|library) ", "lgpl", "2.0")),
    "LGPL-2.1": (["GNU Lesser General Public License, version 2.1", "LGPLv2.1"], _gnu("lesser ", "lgpl", "2.1")),
    "LGPL-3.0": (["GNU Lesser General Public License, version 3", "LGPLv3"], _gnu("lesser ", "lgpl", "3.0")),
    "AGPL-3.0": (["GNU Affero General Public License, version 3", "AGPLv3"], _gnu("affero ", "agpl", "3.0")),
    "CC-BY-4.0": (["CC BY 4.0", "Creative Commons Attribution 4.0 International"], rf"{_CC}{_FOUR}"),
    "CC-BY-SA-4.0": (["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
                     rf"{_CC} (sa|share ?alike){_FOUR}"),
    "CC-BY-ND-4.0": (["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"],
                     rf"{_CC} (nd|no ?deriv[a-z]*){_FOUR}"),
    "CC-BY-NC-4.0": (["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
                     rf"{_CC} (nc|non ?commercial){_FOUR}"),
    "CC-BY-NC-SA-4.0": (["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
                        rf"{_CC} (nc|non ?commercial) (sa|share ?alike){_FOUR}"),
    "CC-BY-NC-ND-4.0": (["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"],
                        rf"{_CC} (nc|non ?commercial) (nd|no ?deriv[a-z]*){_FOUR}"),
    "CC0-1.0": (["CC0 1.0 Universal"], r"\bcc0\b"),
    "BSD-2-Clause": (["BSD 2-Clause License"], r"\bbsd (2|two) clause|\b(2|two) clause bsd|\bsimplified bsd"),
    "BSD-3-Clause": (["BSD 3-Clause License", "BSD-style license"],
                     r"\bbsd (3|three) clause|\b(3|three) clause bsd|\b(new|modified) bsd|\bbsd style"),
    "MPL-1.1": (["Mozilla Public License, v. 1.1"], rf"\b(mozilla public licen[cs]e|mpl) ?{_V}1\.1\b"),
    "MPL-2.0": (["Mozilla Public License, v. 2.0"], rf"\b(mozilla public licen[cs]e|mpl) ?{_V}2(\.0)?\b"),
    "EPL-2.0": (["Eclipse Public License, v. 2.0"], rf"\b(eclipse public licen[cs]e|epl) ?{_V}2(\.0)?\b"),
    "BSL-1.0": (["Boost Software License, Version 1.0"], r"\bboost software licen[cs]e"),
    "Unlicense": (["The Unlicense"], r"\bthe unlicen[cs]e\b"),
    "Zlib": (["zlib License"], r"\bzlib licen[cs]e"),
    **{f"GFDL-{v}": ([f"GNU Free Documentation License, Version {v}", f"GFDL {v}"],
                     rf"\b(gnu free documentation licen[cs]e|gfdl) ?{_V}{v.replace('.', '[.]')}\b") for v in ("1.2", "1.3")},
    "Artistic-1.0-Perl": (["Artistic License"], rf"\bartistic licen[cs]e(?! ?{_V}2)"),
    "0BSD": (["BSD Zero Clause License", "0BSD"], r"\b(zero|0) ?clause bsd|\bbsd (zero|0) clause|\b0bsd\b"),
    "proprietary": (["All rights reserved"], r"\ball rights reserved\b"),
}
WORDINGS = ["{}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
            "Use of this source code is governed by a {}.", "This Source Code Form is subject to the terms of the {}.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
            "the Free Software Foundation, either of the License, or (at your option) any later version."]
#: What the whole texts in ``licence_texts`` say and their relatives do not.
TEXTS = {
    "Apache-2.0": r"\bapache license version 2\.0\b",
    "Artistic-1.0-Perl": r"\bthe artistic license(?! 2)",
    "CC0-1.0": r"\bcc0 1\.0 universal",
    **{f"GFDL-{v}": rf"\bgnu free documentation license version {v}\b" for v in ("1.2", "1.3")},
    **{f"GPL-{v}.0": rf"\bgnu general public license version {v}(?![.0-9])" for v in "123"},
    "LGPL-2.0": r"\bgnu library general public license version 2(?![.0-9])",
    "LGPL-2.1": r"\bgnu lesser general public license version 2\.1\b",
    "LGPL-3.0": r"\bgnu lesser general public license version 3(?![.0-9])",
    "MPL-1.1": r"\bmozilla public license version 1\.1\b",
    "MPL-2.0": r"\bmozilla public license version 2\.0\b",
    "BSL-1.0": r"\bboost software license version 1\.0\b",
    "MIT": r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software and associated",
    "ISC": r"\bpermission to use copy modify and (or )?distribute this software .*permission notice appear in all copies",
    "0BSD": r"\bpermission to use copy modify and (or )?distribute this software (?!.*appear in all copies)",
    "BSD-2-Clause": r"\bredistribution and use in source (?!.*(endorse or promote|advertising materials))",
    "BSD-3-Clause": r"\bredistribution and use in source (?!.*advertising materials).*endorse or promote",
    "Unlicense": r"\bfree and unencumbered software released into the public domain\b",
    "Zlib": r"\baltered source versions must be plainly marked\b",
}
MARKS = r"(?i)licen[cs]|\bspdx\b|rights reserved|copyright|creative commons|\bcc[ -]by\b|\bcc0\b|\b[al]?gpl|\bgfdl|\b0bsd|redistribution and use"
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-][a-z0-9.-]+)?$"
#: Least likeness of notices, which name their licence, and of whole texts.
AT_LEAST = {False: 0.3, True: 0.8}
_WORD = "[a-z0-9]+(?:[.-][0-9]+)*"
_TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]*[A-Za-z0-9.+)])"
#: Lines that name the holders; a text can have any number of them.
_HOLDERS = r"(?im)^[^a-z\n]*(portions )?copyright[ \t]*(\(c\)|\u00a9|[0-9<\[{])[^\n]*$"
_COMMENT = r"^\\s*($|#|//|/[*]|[*]|<!--|--|;|%)"


def _templates() -> tuple[list[tuple[str, bool, int, str, float]], dict[str, float]]:
    """Rows ``(licence, whole, number, word, value)`` of all templates, and the weight of each word."""
    texts = [(name, False, wording.format(n)) for name, (names, _) in NOTICES.items() for n in names for wording in WORDINGS]
    texts += [(name, True, (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text("utf-8")) for name in TEXTS]
    counts = [Counter(re.findall(_WORD, re.sub(_HOLDERS, "", text).lower())) for _, _, text in texts]
    # A word weighs less the more templates have it.
    held = Counter(word for words in counts for word in words)
    weights = {word: math.log((len(texts) + 1) / n) + 1 for word, n in held.items()}
    rows = []
    for number, ((name, whole, _), words) in enumerate(zip(texts, counts)):
        norm = math.sqrt(sum((n * weights[w]) ** 2 for w, n in words.items()))
        rows += [(name, whole, number, w, n * weights[w] / norm) for w, n in words.items()]
    return rows, weights


def _stated(patterns: dict[str, str]) -> str:
    """SQL for the licences whose pattern ``flat`` matches."""
    return "array_compact(array(" + ", ".join(f"IF(flat RLIKE r'{p}', '{name}', NULL)" for name, p in patterns.items()) + "))"


def file_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``(path, licence, likeness, licensed_by)`` for every distinct path.

    ``licensed_by`` is the file itself, or the directory whose licence file it inherits from; without
    either, all three are null. An SPDX tag counts before a whole licence text, that before a notice, and any of
    them before reserved rights; then the most alike, equal ones by name. Texts are read
    whole; a null text has no notice, and rows without a path are left out. Rows that repeat count
    once. Other columns are not read.
    """
    spark = files.sparkSession
    rows = files.select(F.col(path).alias("path"), F.col(text).alias("text")).where("path IS NOT NULL")
    comment = (f"CASE WHEN element_at(split(path, '/'), -1) RLIKE r'{LICENCE_FILES}' THEN text "
               "WHEN ltrim(text) LIKE '/*%' THEN substring_index(text, '*/', 1) ELSE array_join(slice(lines, 1, "
               f"coalesce(nullif(array_position(transform(lines, l -> l RLIKE '{_COMMENT}'), false), 0) - 1, size(lines))), '\\n') END")
    parts = rows.where(F.col("text").rlike(MARKS)).withColumn("lines", F.split("text", "\n")).select("path", F.explode(F.expr(
        f"array_distinct(concat(array(struct(true AS whole, {comment} AS part)), transform(concat(lines, "
        r"split(text, '\n[^A-Za-z0-9\n]*\n')), l -> struct(false AS whole, l AS part))))")).alias("p")).select(
        "path", "p.*").where(F.col("part").rlike(MARKS)).withColumn("key", F.md5("part"))
    flat = r"trim(regexp_replace(regexp_replace(lower(part), '(?<![0-9])[.]|[.](?![0-9])', ' '), '[^a-z0-9.]+', ' '))"
    units = parts.groupBy("key", "whole").agg(F.first("part").alias("part"))
    tagged = units.select("key", "whole", F.regexp_extract("part", _TAG, 1).alias("licence")).where("licence <> ''").selectExpr(
        "key", "whole", "struct(4 AS rank, 1D AS likeness, licence) AS best")
    # The generator works out ``flat`` once for all patterns.
    patterns = f"IF(whole, {_stated(TEXTS)}, {_stated({name: pattern for name, (_, pattern) in NOTICES.items()})})"
    stated = units.select("key", "whole", "part", F.explode(F.expr(
        f"filter(transform(array({flat}), flat -> {patterns}), s -> size(s) > 0)")).alias("stated"))

    templates, weights = _templates()
    known = F.broadcast(spark.createDataFrame(templates, "licence string, whole boolean, number int, word string, template double"))
    weight = F.broadcast(spark.createDataFrame(list(weights.items()), "word string, idf double"))
    # Words that no template has, such as names of people and programs, say nothing about the licence.
    compared = F.lower(F.when(F.col("whole"), F.regexp_replace("part", _HOLDERS, "")).otherwise(F.col("part"))).alias("part")
    valued = stated.select("key", "whole", "stated", compared).select("key", "whole", "stated", F.explode(F.expr(
        f"regexp_extract_all(part, '{_WORD}', 0)")).alias("word")).groupBy(
        "key", "whole", "stated", "word").agg(F.count("*").alias("n")).join(weight, "word").withColumn("value", F.expr("n * idf"))
    size = valued.groupBy("key", "whole").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    common = valued.join(known, ["word", "whole"]).where("array_contains(stated, licence)").groupBy(
        "key", "whole", "licence", "number").agg(F.sum(F.col("value") * F.col("template")).alias("dot"))
    alike = common.join(size, ["key", "whole"]).withColumn("likeness", F.col("dot") / F.col("norm")).where(
        f"likeness >= IF(whole, {AT_LEAST[True]}, {AT_LEAST[False]})").selectExpr(
        "key", "whole", "struct(CASE WHEN whole THEN 3 WHEN licence = 'proprietary' THEN 1 ELSE 2 END AS rank, likeness, licence) AS best")
    best = alike.union(tagged).groupBy("key", "whole").agg(F.max("best").alias("best"))
    own = parts.select("path", "key", "whole").join(best, ["key", "whole"]).groupBy("path").agg(F.max("best").alias("own"))

    above = "slice(split(path, '/'), 1, size(split(path, '/')) - 1)"
    licensed = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILES)).groupBy(
        F.expr(f"array_join({above}, '/')").alias("folder")).agg(F.max("own").alias("given"))
    paths = rows.select("path").distinct().join(own, "path", "left")
    bare = paths.where("own IS NULL").select("path", F.expr(
        f"explode(transform(sequence(0, size({above})), n -> struct(n, array_join(slice({above}, 1, n), '/') AS folder))) AS level"))
    inherited = bare.select("path", "level.n", "level.folder").join(licensed, "folder").groupBy("path").agg(
        F.max(F.struct("n", "given", "folder")).alias("nearest"))
    return paths.join(inherited, "path", "left").select(
        "path", F.coalesce("own.licence", "nearest.given.licence").alias("licence"),
        F.coalesce("own.likeness", "nearest.given.likeness").alias("likeness"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.folder")).alias("licensed_by"))
