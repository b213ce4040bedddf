"""Licence recognition by sentences: known sentences get ids, ids in order name a licence.

Texts are normalised, and the sentences in ``SENTENCES`` become ids, however their
lines are wrapped. A licence is found where all ids of one of its ``RULES`` follow each
other. Sentences that are no licence text may stand between them. SPDX lines name
licences by themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised licence sentences by id: lower case, one space between words.
SENTENCES = {
    1: "released under the mit license",
    2: "licensed under the mit license",
    3: "permission is hereby granted free of charge to any person obtaining a copy of this "
       "software and associated documentation files the software to deal in the software "
       "without restriction including without limitation the rights to use copy modify merge "
       "publish distribute sublicense and or sell copies of the software and to permit persons "
       "to whom the software is furnished to do so subject to the following conditions",
    4: "the above copyright notice and this permission notice shall be included in all copies "
       "or substantial portions of the software",
    5: "licensed under the apache license version 2 0",
    6: "licensed under the apache license version 2 0 the license",
    7: "you may not use this file except in compliance with the license",
    8: "this work is licensed under the gnu general public license version 2",
    9: "this work is licensed under the gnu general public license version 3",
    10: "this program is free software",
    11: "you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
    12: "either version 2 of the license or at your option any later version",
    13: "either version 3 of the license or at your option any later version",
    14: "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    15: "redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer",
    16: "redistributions in binary form must reproduce the above copyright notice this list of "
        "conditions and the following disclaimer in the documentation and or other materials "
        "provided with the distribution",
    17: "licensed under cc by 4 0",
    18: "licensed under cc by sa 4 0",
    19: "licensed under cc by nc 4 0",
    20: "this work is licensed under a creative commons attribution 4 0 international license",
    21: "this source code form is subject to the terms of the mozilla public license v 2 0",
    22: "you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 2 of the license "
        "or at your option any later version",
    23: "you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license "
        "or at your option any later version",
    24: "this work is licensed under a creative commons attribution sharealike 4 0 "
        "international license",
    25: "this work is licensed under a creative commons attribution noncommercial 4 0 "
        "international license",
}
#: Sentence ids that must follow each other, and the licence that they name.
RULES = (
    ((1,), "MIT"), ((2,), "MIT"), ((3, 4), "MIT"),
    ((5,), "Apache-2.0"), ((6,), "Apache-2.0"),
    ((8,), "GPL-2.0"), ((10, 11, 12), "GPL-2.0"), ((9,), "GPL-3.0"), ((10, 11, 13), "GPL-3.0"),
    ((10, 22), "GPL-2.0"), ((10, 23), "GPL-3.0"),
    ((14, 15, 16), "BSD"), ((17,), "CC-BY-4.0"), ((20,), "CC-BY-4.0"),
    ((18,), "CC-BY-SA-4.0"), ((19,), "CC-BY-NC-4.0"), ((21,), "MPL-2.0"),
    ((24,), "CC-BY-SA-4.0"), ((25,), "CC-BY-NC-4.0"),
)
#: SPDX identifiers in lower case, and the licence that each names.
SPDX = {
    "mit": "MIT", "apache-2.0": "Apache-2.0", "mpl-2.0": "MPL-2.0",
    "bsd-2-clause": "BSD", "bsd-3-clause": "BSD", "bsd-4-clause": "BSD",
    "cc-by-4.0": "CC-BY-4.0", "cc-by-sa-4.0": "CC-BY-SA-4.0", "cc-by-nc-4.0": "CC-BY-NC-4.0",
    **{f"gpl-{version}{form}": f"GPL-{version}" for version in ("2.0", "3.0")
       for form in ("", "+", "-only", "-or-later")},
}
_NAME = r"[(\x20]*[a-z0-9.-]*[a-z0-9+][)\x20]*"
SPDX_LINE = rf"(?i)spdx-license-identifier:[\x20\t]*({_NAME}(?:\b(?:and|or|with)\b{_NAME})*)"
#: Ends a sentence in normalised text, where a line feed may also lie inside one.
END = "\x1e"


def known_sentences(text: Column) -> Column:
    """Those of ``SENTENCES`` that ``text`` has, in their order and with their line feeds.

    They begin and end at a sentence's end or a line's. A line that starts in lower
    case continues the last one; any other may do so.
    """
    # Of many blank lines two stay, as the next pattern would look through the rest from each of them.
    plain = F.regexp_replace(text, r"\n[\s#/*]*\n", "\n\n")
    plain = F.lower(F.regexp_replace(plain, r"\r?\n[\s#/*]*(?=[a-z(])", " "))
    for pattern, mark in ((r"(?:[;:!?]|(?<!\bv)\.)(?=\s)", END),     # not after "v. 2.0"
                          (rf"[^a-z0-9\n{END}]+", " "),
                          (rf"\x20?([\n{END}])[\x20\n{END}]*", "$1")):
        plain = F.regexp_replace(plain, pattern, mark)
    # Of two sentences that start alike the longer one counts.
    lines = "|".join(line.replace(" ", r"[\x20\n]")
                     for line in sorted(SENTENCES.values(), key=len, reverse=True))
    return F.regexp_extract_all(F.trim(plain), F.lit(rf"(?<![^\n{END}])(?:{lines})(?![^\n{END}])"),
                                F.lit(0))


def spdx_names(text: Column) -> Column:
    """The licences, null for unknown ones, in the SPDX lines of ``text``."""
    known = F.create_map(*(F.lit(part) for pair in SPDX.items() for part in pair))
    parts = F.split(F.lower(F.array_join(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), " ")),
                    r"[()\x20]+")
    return F.transform(parts, lambda part: F.element_at(known, part))


def scan_licences(documents_df: DataFrame) -> DataFrame:
    """``documents_df`` without ``text``, with ``licences`` and ``sentence_ids``.

    ``licences`` lists the names found in the whole text, each once and sorted;
    ``sentence_ids`` the known sentences in their order. Both are empty where
    nothing is found, as for null and empty texts. Columns already named so are
    replaced.
    """
    known = F.create_map(*(part for number, line in SENTENCES.items()
                           for part in (F.lit(line), F.lit(number))))
    text = F.coalesce("text", F.lit(""))
    ids = F.transform(known_sentences(text),
                      lambda line: F.element_at(known, F.translate(line, "\n", " ")))
    trail = F.concat(F.lit(","), F.array_join(F.col("sentence_ids").cast("array<string>"), ","),
                     F.lit(","))
    found = [F.when(trail.contains(f",{','.join(map(str, rule))},"), F.lit(name))
             for rule, name in RULES]
    names = F.concat(F.array(*found), spdx_names(text))
    return (documents_df.withColumn("sentence_ids", ids)
            .withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(names))))
            .drop("text"))


def licence_names() -> list[str]:
    """All licences that can be found."""
    return sorted(reduce(lambda names, rule: names | {rule[1]}, RULES, set()))
