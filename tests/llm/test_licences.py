"""Licences found in the usual notices, however these are wrapped."""

import textwrap

from millrace.llm.licences import licence_names, scan_licences

GPL = ("This program is free software{0} you can redistribute it and/or modify it under the terms of "
       "the GNU General Public License as published by the Free Software Foundation{1} either version "
       "{2} of the License, or (at your option) any later version.")
CC = "This work is licensed under a Creative Commons {} 4.0 International License."
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this '
            'software and associated documentation files (the "Software"), to deal in the Software '
            'without restriction, including without limitation the rights to use, copy, modify, merge, '
            'publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons '
            'to whom the Software is furnished to do so, subject to the following conditions: The above '
            'copyright notice and this permission notice shall be included in all copies or substantial '
            'portions of the Software.'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                   'file except in compliance with the License.'),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", GPL.format(";", ";", 2)), ("GPL-2.0", GPL.format(";", ",", 2)),
    ("GPL-3.0", GPL.format(":", ",", 3)), ("GPL-3.0", GPL.format(":", ";", 3)),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met: 1. Redistributions of source code "
            "must retain the above copyright notice, this list of conditions and the following "
            "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
            "this list of conditions and the following disclaimer in the documentation and/or other "
            "materials provided with the distribution."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-4.0", CC.format("Attribution")),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-SA-4.0", CC.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", CC.format("Attribution-NonCommercial")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
                "copy of the MPL was not distributed with this file, You can obtain one at "
                "https://mozilla.org/MPL/2.0/."),
]
SPDX = {
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Linux-syscall-note */\nint a;": ["GPL-2.0"],
    "# SPDX-License-Identifier: (Apache-2.0 OR BSD-3-Clause)\nmit": ["Apache-2.0", "BSD"],
    "SPDX-License-Identifier: MPL-2.0.": ["MPL-2.0"],
}
OTHERS = ["This is not\nreleased under the MIT License.", "Released under the MIT\n\nSchool", "mit", None]


def test_every_notice_is_found_in_any_wrapping(spark):
    assert {name for name, _ in NOTICES} == set(licence_names())
    cases = [([name], notice) for name, notice in NOTICES]
    for width in (20, 33, 50, 72, 79):
        for mark in ("", " * ", "# "):
            cases += [([name], "A title\n\n" + textwrap.indent(textwrap.fill(
                notice, width, break_on_hyphens=False, break_long_words=False), mark) + "\n\nMore text") for name, notice in NOTICES]
    cases += [(names, text) for text, names in SPDX.items()] + [([], text) for text in OTHERS]
    df = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {row.doc_id: row.licences for row in scan_licences(df).collect()}
    assert [(cases[n], names) for n, names in found.items() if names != cases[n][0]] == []
    assert len(found) == len(cases)


def test_blank_lines_and_columns_of_the_same_names(spark):
    blank = "\n" * 30_000
    texts = [f"Title{blank}Released under the MIT License.{blank}End", f"Released{blank}under the mit license",
             "Released under the\r\n\r\n# \r\n  MIT license"]
    df = spark.createDataFrame([(n, text, "mine", 7) for n, text in enumerate(texts)],
                               "doc_id long, text string, licences string, sentence_ids int")
    found = scan_licences(df)
    assert sorted(found.columns) == ["doc_id", "licences", "sentence_ids"]
    assert {row.doc_id: row.licences for row in found.collect()} == {0: ["MIT"], 1: ["MIT"], 2: ["MIT"]}
