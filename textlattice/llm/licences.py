"""Recognise licences by their sentences, with DataFrame functions only.

The known sentences of licence notices are looked up in the normalised text,
also where they are wrapped over several lines or stand in a comment, and a
licence is recognised where its sentences follow one another in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission"]


def _gnu(name: str, program: str, licence: str, version: str) -> list[tuple[str, list[str]]]:
    """The notice of a GNU licence "or any later version", in its two usual punctuations."""
    free, terms = f"This {program} is free software", (
        f"you can redistribute it and/or modify it under the terms of the GNU {licence} as published by the Free "
        "Software Foundation")
    later = f"either version {version} of the License, or (at your option) any later version"
    return [(name, [free, f"{terms}, {later}"]), (name, [free, terms, later])]


# Licence rules: the sentences of a notice, in order.  Spelling, case and
# punctuation don't matter.  A licence may have several rules.
RULES: list[tuple[str, list[str]]] = [
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0"]),
    ("Apache-2.0", [
        "Licensed under the Apache License, Version 2.0 (the \"License\")",
        "you may not use this file except in compliance with the License"]),
    ("Apache-2.0", ["SPDX-License-Identifier: Apache-2.0"]),
    ("MIT", ["Released under the MIT License"]),
    ("MIT", ["Licensed under the MIT License"]),
    ("MIT", ["SPDX-License-Identifier: MIT"]),
    ("MIT", [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software"]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3"]),
    ("GPL-3.0", ["SPDX-License-Identifier: GPL-3.0-only"]),
    *_gnu("GPL-2.0-or-later", "program", "General Public License", "2"),
    *_gnu("GPL-3.0-or-later", "program", "General Public License", "3"),
    *_gnu("LGPL-2.1-or-later", "library", "Lesser General Public License", "2.1"),
    *_gnu("LGPL-3.0-or-later", "library", "Lesser General Public License", "3"),
    *_gnu("LGPL-3.0-or-later", "program", "Lesser General Public License", "3"),
    *_gnu("AGPL-3.0-or-later", "program", "Affero General Public License", "3"),
    ("GPL-2.0-only", [
        "This program is free software",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
        "published by the Free Software Foundation"]),
    *[(name, [f"SPDX-License-Identifier: {name}"]) for name in (
        "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only",
        "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0",
        "Unlicense", "CC0-1.0")],
    ("BSD-2-Clause", BSD_CLAUSES[:2]),
    ("BSD-3-Clause", BSD_CLAUSES),
    ("ISC", [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"]),
    ("ISC", [
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0"]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0"]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0"]),
]

# No sentence goes on behind an empty line, or a mark before a blank but not a
# number, as in "v. 2.0".  It may begin and end at any line feed.
_END = r"[;:.!?]+(?=\s+[^\s\d])|\n(?=\n)"
# The last BSD clause names the holder.
_HOLDER = r"(neither\s+the\s+name\s+of)\s[^;:!?]{1,200}?\s(nor\s+the\s+names\s+of)"
# Signs at the start of a line, as in a comment.
_LINE_START = r"(?md)^[^\p{L}\p{N}\n]+"


def _normal(text: F.Column) -> F.Column:
    """Lower case, with every run of other signs as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def known_sentences(rules: list[tuple[str, list[str]]]) -> dict[str, int]:
    """A number for each sentence of the rules."""
    return {s: i for i, s in enumerate(dict.fromkeys(s for _, parts in rules for s in parts), start=1)}


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``id_col``, ``sentence_ids`` and ``licences`` of every row.

    ``sentence_ids`` are the known sentences in text order, ``licences`` the
    sorted names of the rules whose sentences occur one behind the other, with
    nothing but unknown sentences between them.  A rule doesn't count where a
    longer one that begins with its sentences goes on.  Both are empty for a
    text without notices or a NULL text.  Rows aren't combined, and other columns
    are ignored.
    """
    numbers = known_sentences(rules)
    spark = docs.sparkSession
    normal = {r.n: r.i for r in spark.createDataFrame(list(numbers.items()), "s string, i int")
              .select(_normal("s").alias("n"), "i").collect()}
    lookup = F.create_map(*[F.lit(x) for pair in normal.items() for x in pair])
    text = F.regexp_replace(F.lower(text_col), r"(spdx-license-identifier):", "$1")
    text = F.regexp_replace(F.regexp_replace(text, _LINE_START, ""), _HOLDER, "$1 the copyright holder $2")
    ended = F.regexp_replace(text, _END, "\x01")
    plain = F.regexp_replace(ended, r"[^\p{L}\p{N}\n\x01]+", " ")
    # The longest first, as one sentence may begin like another.
    known = "|".join(n.replace(" ", r"[ \n]+") for n in sorted(normal, key=len, reverse=True))
    whole = F.regexp_extract_all(plain, F.lit(rf"(?:^|[\n\x01]) ?({known})(?= ?(?:[\n\x01]|$))"), F.lit(1))
    # Only texts with a word of every notice are searched.
    found = F.when(F.col(text_col).rlike(r"(?i)licen[sc]e|copyright|\bfree\b"), F.transform(
        whole, lambda s: F.element_at(lookup, _normal(s)))).otherwise(F.array().cast("array<int>"))
    rows = docs.select(F.col(id_col), found.alias("sentence_ids"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))

    def pattern(parts: list[str]) -> str:
        longer = [str(numbers[p[len(parts)]]) for _, p in rules if len(p) > len(parts) and p[:len(parts)] == parts]
        return " " + " ".join(str(numbers[s]) for s in parts) + " " + (f"(?!(?:{'|'.join(longer)}) )" if longer else "")

    names = [F.when(sequence.rlike(pattern(parts)), F.lit(name)) for name, parts in rules]
    return rows.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))))
