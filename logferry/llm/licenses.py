"""License scans by sentence rules.

Every sentence of a text is normalised and looked up among the sentences of known licences; the
identifiers found, in text order, are then matched against the ordered rule of each licence.
Everything is one expression over a row: no shuffle, and no code outside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for any name in a sentence of a rule.
ANY = "<any name>"

#: Per licence, the ways to state it: sentences that must follow one another in this order
#: (others may stand between them).
RULES: dict[str, list[list[str]]] = {
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0."],
        ["Licensed under the Apache License, Version 2.0 (the \"License\");", "you may not use this file except in compliance with the License."],
        ["SPDX-License-Identifier: Apache-2.0"],
    ],
    "MIT": [
        ["Released under the MIT License."],
        ["Licensed under the MIT License."],
        ["SPDX-License-Identifier: MIT"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ],
    ],
    "ISC": [
        ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
        ["SPDX-License-Identifier: ISC"],
    ],
    "BSD-2-Clause": [
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        ],
        ["SPDX-License-Identifier: BSD-2-Clause"],
    ],
    "BSD-3-Clause": [
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            f"Neither the name of {ANY} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        ],
        ["SPDX-License-Identifier: BSD-3-Clause"],
    ],
    "GPL-3.0": [
        ["This work is licensed under the GNU General Public License, version 3."],
        [
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "You should have received a copy of the GNU General Public License along with this program.",
        ],
        ["SPDX-License-Identifier: GPL-3.0-only"],
        ["SPDX-License-Identifier: GPL-3.0-or-later"],
    ],
    "GPL-2.0": [
        ["This work is licensed under the GNU General Public License, version 2."],
        [
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
            "either version 2 of the License, or (at your option) any later version.",
        ],
        [
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
            "version 2 of the License.",
        ],
        ["you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."],
        ["SPDX-License-Identifier: GPL-2.0-only"],
        ["SPDX-License-Identifier: GPL-2.0-or-later"],
        ["SPDX-License-Identifier: GPL-2.0"],
    ],
    "LGPL-2.1": [
        [
            "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
            "either version 2.1 of the License, or (at your option) any later version.",
        ],
        ["SPDX-License-Identifier: LGPL-2.1-only"],
        ["SPDX-License-Identifier: LGPL-2.1-or-later"],
    ],
    "LGPL-3.0": [
        ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
        ["SPDX-License-Identifier: LGPL-3.0-only"],
        ["SPDX-License-Identifier: LGPL-3.0-or-later"],
    ],
    "AGPL-3.0": [
        ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
        ["SPDX-License-Identifier: AGPL-3.0-only"],
        ["SPDX-License-Identifier: AGPL-3.0-or-later"],
    ],
    "EPL-2.0": [
        ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
        ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0."],
        ["SPDX-License-Identifier: EPL-2.0"],
    ],
    "Unlicense": [
        ["This is free and unencumbered software released into the public domain."],
        ["SPDX-License-Identifier: Unlicense"],
    ],
    "CC0-1.0": [
        [f"To the extent possible under law, {ANY} has waived all copyright and related or neighboring rights to {ANY}."],
        ["This work is marked with CC0 1.0 Universal."],
        ["SPDX-License-Identifier: CC0-1.0"],
    ],
    "MPL-2.0": [
        ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        ["SPDX-License-Identifier: MPL-2.0"],
    ],
    "CC-BY-NC-4.0": [
        ["Licensed under CC BY-NC 4.0."],
        ["This work is licensed under CC BY-NC 4.0."],
        ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
        ["SPDX-License-Identifier: CC-BY-NC-4.0"],
    ],
    "CC-BY-SA-4.0": [
        ["Licensed under CC BY-SA 4.0."],
        ["This work is licensed under CC BY-SA 4.0."],
        ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
        ["SPDX-License-Identifier: CC-BY-SA-4.0"],
    ],
    "CC-BY-4.0": [
        ["Licensed under CC BY 4.0."],
        ["This work is licensed under CC BY 4.0."],
        ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
        ["SPDX-License-Identifier: CC-BY-4.0"],
    ],
}

#: Licences whose rule holds another's: the longer one replaces the shorter.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}

# Signs that may stand before a line of a notice: bullets and comment marks.
_MARGIN = r"(?m)^[ \t]*(?:[*#;/>-]+|\(?\d{1,2}[.)])[ \t]+"
# A sentence ends at one of .;:!? before white space (but for "v. 2.0" and the tag of an
# identifier) and at a blank line.  A single line end may be a wrapped line or the end of a
# title, so texts are read both ways.
_STOP = r"(?<=[.;:!?])(?<!\b[vV]\.)(?<!Identifier:)\s+|\n\s*\n"
_READINGS = (_STOP, _STOP + r"|\n")


def normalised(sentence: Column) -> Column:
    """Lower case, with everything but letters and digits as single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _key(sentence: str) -> str:
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def sentence_ids(rules: dict[str, list[list[str]]] = RULES) -> dict[str, int]:
    """Identifier of each normalised sentence that a rule uses."""
    sentences = dict.fromkeys(_key(s) for ways in rules.values() for way in ways for s in way)
    return {s: i for i, s in enumerate(sentences, 1)}


def _without_names(key: Column, known: dict[str, int]) -> Column:
    """A normalised sentence with the name in it replaced, if a rule allows any there."""
    for sentence in known:
        fixed = sentence.split(_key(ANY))
        if len(fixed) > 1:
            fits = key.startswith(fixed[0]) & key.rlike("^" + ".+".join(fixed) + "$")
            key = F.when(fits, F.lit(sentence)).otherwise(key)
    return key


def scan(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    rules: dict[str, list[list[str]]] = RULES, includes: dict[str, str] = INCLUDES,
) -> DataFrame:
    """``id``, the identifiers of the known ``sentences`` and the ``licenses`` stated.

    One row per input row; a NULL or empty text states none.  A sentence or licence is reported
    once however often it occurs.  ``rules`` and ``includes`` can be replaced or extended; they have
    the form of ``RULES`` and ``INCLUDES``.
    """
    known = sentence_ids(rules)
    shortest = min(map(len, known))
    lookup = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    text = F.regexp_replace(F.col(text_col), _MARGIN, "")

    def identifiers(stop: str) -> Column:
        keys = F.transform(F.split(text, stop), normalised)
        keys = F.filter(keys, lambda k: F.length(k) >= shortest)  # others are unknown
        found = F.filter(F.transform(keys, lambda k: lookup[_without_names(k, known)]), lambda i: i.isNotNull())
        return F.coalesce(found, F.array().cast("array<int>"))

    ways = {f"reading{i}": identifiers(stop) for i, stop in enumerate(_READINGS)}
    rows = documents.select(F.col(id_col).alias("id"), *(ids.alias(name) for name, ids in ways.items()))
    licenses = F.array_union(*(_stated(way, rules, known) for way in ways))
    for longer, shorter in includes.items():
        licenses = F.when(F.array_contains(licenses, longer), F.array_remove(licenses, shorter)).otherwise(licenses)
    return rows.select("id", F.array_union(*ways).alias("sentences"), licenses.alias("licenses"))


def _stated(sentences: str, rules: dict[str, list[list[str]]], known: dict[str, int]) -> Column:
    """The licences whose rule the identifiers in column ``sentences`` follow."""
    # ",3,7,9," holds 3 and later 9 if it matches ",3,(?:[\d,]*,)?9,"
    trail = F.concat(F.lit(","), F.array_join(sentences, ","), F.lit(","))
    stated = []
    for name, ways in rules.items():
        patterns = ["," + r",(?:[\d,]*,)?".join(str(known[_key(s)]) for s in way) + "," for way in ways]
        stated.append(F.when(trail.rlike("|".join(patterns)), F.lit(name)))
    return F.when(F.size(sentences) > 0, F.array_compact(F.array(*stated))).otherwise(F.array().cast("array<string>"))
