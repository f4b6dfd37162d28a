import re
import textwrap

from tablesync.llm.license_scan import _SIGNS, LICENSE_SENTENCES, known_sentences, scan_licenses


def notice(*identifiers, width=60, prefix=""):
    text = " ".join(LICENSE_SENTENCES[i] for i in identifiers)
    return "\n".join(prefix + line for line in textwrap.wrap(text, width))


def test_licenses_by_sentence_series(spark):
    bsd = ("bsd-grant", "bsd-source", "bsd-binary")
    cases = {
        "Some words | more\nReleased under the MIT License.\nOther words.": ["MIT"],
        "Before. Licensed under CC BY-NC 4.0. After": ["CC-BY-NC-4.0"],
        "x\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.": [
            "GPL-3.0", "all-rights-reserved"],
        "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        notice("mit-grant", "mit-notice", prefix=" * "): ["MIT"],
        notice("mit-notice", "mit-grant"): [],
        notice(*bsd): ["BSD-2-Clause"],
        notice(*bsd, "bsd-endorsement", prefix="# "): ["BSD-3-Clause"],
        "This program is free software: " + notice("gpl-redistribute-3", width=900): ["GPL-3.0"],
        notice("apache-notice", "apache-compliance"): ["Apache-2.0"],
        "A driving licence is not a notice. We reserved a table.": [],
        "word " * 60000 + "\nAll rights reserved.": ["all-rights-reserved"],
        "": [],
    }
    rows = [*enumerate(cases), (None, "All rights reserved."), (99, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, sentences int")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert got == {**dict(enumerate(cases.values())), None: ["all-rights-reserved"], 99: []}


def test_common_notices(spark):
    fsf = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
           "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.")
    cases = {
        fsf.format(";", "General Public License", ";", "2"): ["GPL-2.0"],
        fsf.format(":", "General Public License", ",", "3"): ["GPL-3.0"],
        fsf.format(";", "Lesser General Public License", ";", "2.1"): ["LGPL-2.1"],
        fsf.format(":", "Lesser General Public License", ",", "3"): ["LGPL-3.0"],
        fsf.format(":", "Affero General Public License", ",", "3").replace("\n", "\n * "): ["AGPL-3.0"],
        "This project is licensed under the GNU General Public License v3.0.": ["GPL-3.0"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: MIT-0": [],
        "Licensed under the MIT Licenses of others": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values()))


def test_named_holders_expressions_and_whole_texts(spark):
    bsd = ("bsd-grant", "bsd-source", "bsd-binary")
    named = LICENSE_SENTENCES["bsd-endorsement"].replace("the copyright holder", "Example Corp., Inc.")
    gpl = "GNU GENERAL PUBLIC LICENSE\n     Version {}\n\n Copyright (C) Free Software Foundation, Inc.\n"
    cases = {
        notice(*bsd, width=900) + "\n" + textwrap.fill(named, 60): ["BSD-3-Clause"],
        notice(*bsd, "bsd-advertising", width=70) + "\nThis product includes software.\n" + named: ["BSD-4-Clause"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND (BSD-3-Clause or MIT) */": [
            "BSD-3-Clause", "GPL-2.0", "MIT"],
        "SPDX-License-Identifier: MIT-0 OR ISC": ["ISC"],
        gpl.format("2, June 1991"): ["GPL-2.0"],
        gpl.format("3, 29 June 2007"): ["GPL-3.0"],
        gpl.replace("GENERAL", "AFFERO GENERAL").format("3, 19 November 2007"): ["AGPL-3.0"],
        "Neither the name of the street nor the names of its houses are known.": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values()))


def test_every_known_sentence_bears_a_sign():
    sentences = [*LICENSE_SENTENCES.values(), *known_sentences()]
    assert [s for s in sentences if not re.search(_SIGNS, s)] == []
