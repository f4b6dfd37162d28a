"""Licences of documents, recognised from the sentences that state them.

Texts are cut into sentences, and each is normalised to lower-case words. A table maps known licence
sentences to identifiers; the identifiers found in a text, in order, are then compared with rules, each an
ordered series of identifiers. Everything is done by built-in functions, row by row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licences by the names that notices give them, in normalised form, without a leading article.
LICENSE_NAMES = {
    "MIT": ("mit license", "mit licence", "expat license"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"),
    "GPL-2.0": ("gnu general public license version 2", "gnu general public license v2", "gnu gpl version 2", "gnu gpl v2",
                "gnu gplv2", "gpl version 2", "gpl v2", "gplv2", "gpl 2 0"),
    "GPL-3.0": ("gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gnu gpl v3",
                "gnu gplv3", "gpl version 3", "gpl v3", "gplv3", "gpl 3 0"),
    "LGPL-2.1": ("gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "gnu lgpl v2 1",
                 "lgpl v2 1", "lgplv2 1", "lgpl 2 1"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "gnu lesser general public license v3", "gnu lgpl v3",
                 "lgpl v3", "lgplv3", "lgpl 3 0"),
    "AGPL-3.0": ("gnu affero general public license version 3", "gnu affero general public license v3", "gnu agpl v3",
                 "agpl v3", "agplv3", "agpl 3 0"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license v 2 0", "mpl 2 0"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license"),
    "BSD-4-Clause": ("bsd 4 clause license", "4 clause bsd license", "original bsd license"),
    "ISC": ("isc license",),
    "CC0-1.0": ("cc0 1 0", "cc0", "creative commons zero v1 0 universal"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international license"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
    "CC-BY-ND-4.0": ("cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"),
}
#: Beginnings of a sentence that places a text under a licence, in normalised form.
LICENSE_PHRASES = (
    "licensed under", "released under", "distributed under", "available under", "published under",
    "this work is licensed under", "this file is licensed under", "this project is licensed under",
    "this software is licensed under", "this software is released under", "this program is distributed under",
    "you can redistribute it and or modify it under the terms of", "spdx license identifier")
#: Sentences of licence texts and notices, as they are printed, with their identifiers.
LICENSE_SENTENCES = {
    "all-rights-reserved": "All rights reserved.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software."),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."),
    "bsd-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."),
    "bsd-advertising": (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement:"),
    "gpl-2-head": "GNU General Public License Version 2, June 1991",
    "gpl-3-head": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-head": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-head": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-head": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-2-head": "Apache License Version 2.0, January 2004",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl-redistribute-2": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 2 of the License, or (at your option) any later version."),
    "gpl-redistribute-3": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "lgpl-redistribute-2.1": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "lgpl-redistribute-3": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "agpl-redistribute-3": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Licence and the identifiers that state it, in this order; others may stand between them.
LICENSE_RULES = (
    ("all-rights-reserved", ("all-rights-reserved",)),
    ("Unlicense", ("public-domain",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement")),
    ("Apache-2.0", ("apache-notice", "apache-compliance")),
    ("Apache-2.0", ("apache-2-head",)),
    ("GPL-2.0", ("gpl-2-head",)),
    ("GPL-3.0", ("gpl-3-head",)),
    ("LGPL-2.1", ("lgpl-2.1-head",)),
    ("LGPL-3.0", ("lgpl-3-head",)),
    ("AGPL-3.0", ("agpl-3-head",)),
    ("GPL-2.0", ("gpl-redistribute-2",)),
    ("GPL-3.0", ("gpl-redistribute-3",)),
    ("LGPL-2.1", ("lgpl-redistribute-2.1",)),
    ("LGPL-3.0", ("lgpl-redistribute-3",)),
    ("AGPL-3.0", ("agpl-redistribute-3",)),
    ("MPL-2.0", ("mpl-subject",)),
)
#: Every known sentence holds one of these, so texts without them are not cut up.
_SIGNS = ("(?i)licen[sc]e|reserved|public domain|permission|redistribut|compliance|acknowledgement"
          "|(?:released|distributed|available|published) under")
#: Notices put a comma or a semicolon before the version, and a holder's name may end with a stop; neither ends the sentence.
_END = r"(?<=[.;:!?])(?<!Identifier:)\s++(?!either version |nor the names of )(?:[0-9*]+[.)]?\s+)?|\A[0-9*]+[.)]?\s+"


#: Where a known sentence names the holder, in normalised form, and what stands there in the sentence as known.
_HOLDER = "^neither the name of .{1,200}? nor the names of (?:its|their|any) contributors(?= may )"
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
_SPDX = "SPDX-License-Identifier:"


def normalise(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def known_sentences() -> dict[str, str]:
    """Identifiers by normalised sentence; a sentence that names a licence has the licence as its identifier."""
    named = {f"{phrase} {article}{name}": license for license, names in LICENSE_NAMES.items() for name in names
             for phrase in LICENSE_PHRASES for article in ("", "the ", "a ")}
    named |= {f"spdx license identifier {normalise(license)}": license for license in LICENSE_NAMES}
    return named | {normalise(text): identifier for identifier, text in LICENSE_SENTENCES.items()}


def _beginning() -> str:
    """A pattern for the longest known sentence that a normalised sentence begins with.

    After a bare identifier only its own additions may follow, as MIT-0 is not MIT.
    """
    def any_of(texts: Iterable[str]) -> str:
        return "(?:" + "|".join(sorted(texts, key=len, reverse=True)) + ")"

    names = any_of(name for names in LICENSE_NAMES.values() for name in names)
    spdx = any_of(map(normalise, LICENSE_NAMES))
    return (rf"^(?:{any_of(map(normalise, LICENSE_SENTENCES.values()))}(?= |$)"
            rf"|spdx license identifier {spdx}(?=(?: only| or later)?(?: with .*)?$)"
            rf"|{any_of(p for p in LICENSE_PHRASES if not p.startswith('spdx'))} (?:the |a )?{names}(?= |$)"
            rf"|spdx license identifier (?:the |a )?{names}$)")


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences that a text's sentences begin with, in order."""
    known = known_sentences()
    table = F.map_from_arrays(F.array(*map(F.lit, known)), F.array(*map(F.lit, known.values())))
    sentences = F.transform(F.split(text, _END, -1), lambda s: F.regexp_replace(
        F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")), _HOLDER, _ANY_HOLDER))
    stated = F.filter(F.transform(sentences, lambda s: F.regexp_extract(s, _beginning(), 0)), lambda s: s != "")
    return F.filter(F.transform(stated, lambda s: F.try_element_at(table, s)), lambda i: i.isNotNull())


def _expressions(text: Column) -> Column:
    """Identifiers in the SPDX expressions of a text: names joined by AND and OR, with brackets around them."""
    stated = F.regexp_extract_all(text, F.lit(rf"(?i){_SPDX}([^\r\n]*)"), F.lit(1))
    names = F.flatten(F.transform(stated, lambda s: F.split(F.translate(s, "()", "  "), r"(?i)\s(?:AND|OR)\s", -1)))
    return F.flatten(F.transform(names, lambda n: _identifiers(F.concat(F.lit(_SPDX + " "), F.trim(n)))))


def _within(rule: tuple[str, ...], longer: tuple[str, ...]) -> bool:
    """Whether the longer rule holds the other's sentences in their order."""
    rest = iter(longer)
    return len(longer) > len(rule) and all(i in rest for i in rule)


def _stated(identifiers: Column) -> Column:
    """Licences whose rule a series of identifiers fulfils; the longest rule holds among those that contain each other."""
    series = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))
    rules = (*LICENSE_RULES, *((license, (license,)) for license in LICENSE_NAMES))
    found = []
    for license, rule in rules:
        longer = [r for _, r in rules if _within(rule, r)]
        holds = series.rlike(".*".join(rf" \Q{i}\E " for i in rule))
        for other in longer:
            holds &= ~series.rlike(".*".join(rf" \Q{i}\E " for i in other))
        found.append(F.when(holds, license))
    return F.array_compact(F.array(*found))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, sentences (identifiers in order) and licenses (distinct, sorted).

    Sentences end at a line's end or at a stop followed by white space. A sentence wrapped over several lines
    is recognised too. Null and empty texts state no licence. Other columns are ignored; repeated rows stay.
    """
    lines = F.flatten(F.transform(F.split("text", r"[\r\n]+", -1), _identifiers))
    wrapped = _identifiers(F.regexp_replace("text", r"[\s/*#]+", " "))
    nothing = F.array().cast("array<string>")
    signs = F.col("text").rlike(_SIGNS)
    found = docs.select("doc_id", F.when(signs, lines).otherwise(nothing).alias("by_line"),
                        F.when(signs, wrapped).otherwise(nothing).alias("by_stop"),
                        F.when(F.col("text").rlike("(?i)" + _SPDX), _expressions(F.col("text"))).otherwise(nothing).alias("named"))
    # One reading may miss a sentence that the other has, and so state a shorter rule; then only the fuller one counts.
    only_line, only_stop = (F.size(F.array_except(a, b)) > 0 for a, b in (("by_line", "by_stop"), ("by_stop", "by_line")))
    of_lines = F.when(only_line, _stated(F.col("by_line"))).otherwise(nothing)
    of_stops = F.when(only_stop | ~only_line, _stated(F.col("by_stop"))).otherwise(nothing)
    known = F.when(F.size("by_stop") > F.size("by_line"), F.col("by_stop")).otherwise(F.col("by_line"))
    return found.select(
        "doc_id", F.concat(known, F.array_except("named", known)).alias("sentences"),
        F.array_sort(F.array_distinct(F.concat(of_lines, of_stops, _stated(F.col("named"))))).alias("licenses"))
