"""Recognition of software and content licences from the sentences that state them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Identifier and wording of known licence sentences.
SENTENCES = [
    ("apache-2.0-grant", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0-grant", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("apache-comply", "you may not use this file except in compliance with the License"),
    ("apache-copy", "You may obtain a copy of the License at"),
    ("apache-2.0-grant", "SPDX-License-Identifier: Apache-2.0"),
    ("mit-name", "SPDX-License-Identifier: MIT"),
    *[("mit-name", f"This {work} is licensed under the MIT License") for work in ("file", "project", "software", "work")],
    ("mit-name", "Released under the MIT License"),
    ("mit-name", "Licensed under the MIT License"),
    ("mit-name", "The MIT License"),
    ("mit-name", "MIT License"),
    ("mit-permission", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
     " associated documentation files (the \"Software\"), to deal in the Software without restriction, including without"
     " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
     " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial"
     " portions of the Software"),
    ("gpl-free", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("gpl-2-free", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("gpl-3-name", "SPDX-License-Identifier: GPL-3.0-only"),
    ("gpl-2-name", "SPDX-License-Identifier: GPL-2.0-only"),
    ("mpl-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("gpl-3-name", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3-name", "Licensed under the GNU General Public License, version 3"),
    ("gpl-2-name", "Licensed under the GNU General Public License, version 2"),
    ("gpl-free", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
     " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
     " any later version"),
    ("gpl-2-free", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
     " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)"
     " any later version"),
    ("gpl-3-name", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
     " Public License version 3 as published by the Free Software Foundation"),
    ("gpl-2-name", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
     " Public License version 2 as published by the Free Software Foundation"),
    ("bsd-permission", "Redistribution and use in source and binary forms, with or without modification, are permitted"
     " provided that the following conditions are met"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
     " following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
     " following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd-endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
     " promote products derived from this software without specific prior written permission"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("all-rights", "All rights reserved"),
]
#: Licence and the sentences that state it, in this order and next to each other but for text that is no licence
#: sentence. Earlier rules win: their sentences count for no later rule.
RULES = [
    ("BSD-3-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-permission", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2.0-grant", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-2.0-grant",)),
    ("MIT", ("mit-name", "mit-permission", "mit-notice")),
    ("MIT", ("mit-permission", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl-2-free",)),
    ("GPL-3.0", ("gpl-3-name",)),
    ("GPL-2.0", ("gpl-2-name",)),
    ("MPL-2.0", ("mpl-2.0",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4.0",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4.0",)),
    ("CC-BY-4.0", ("cc-by-4.0",)),
    ("CC0-1.0", ("cc0",)),
    ("Proprietary", ("all-rights",)),
]
#: A sentence can end at a mark before white space or the end, at a colon or semicolon, before an address, and at a line
#: end unless the next line goes on in lower case or with a digit, behind the signs that open a comment.
_WRAPPED = r"[^\S\n]*\n(?:[^\S\n]|[#*/;%-])*(?=[a-z0-9(])"
_BREAK = r"[.!?]+(?=\s|$)|[:;]+|\n+|\s(?=https?://)"


def _plain(text: Column) -> Column:
    """Lower-case words with single blanks between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _known_sentences(text: Column, known: list[str]) -> Column:
    """Those of the ``known`` wordings that begin and end where a sentence can.

    Such places within a wording do not matter: "v. 2.0" and "free software: you" hold marks, and a line can
    wrap before a capital.
    """
    parts = F.regexp_replace(F.regexp_replace(text, _WRAPPED, " "), _BREAK, "\n")
    parts = F.regexp_replace(F.lower(parts), r"[^\p{L}\p{N}\n]+", " ")
    wordings = "|".join(wording.replace(" ", r"[ \n]+") for wording in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(parts, F.lit(rf"(?:\A|\n) ?({wordings})(?= ?(?:\n|\z))"), F.lit(1))
    return F.transform(found, lambda wording: F.regexp_replace(wording, r"[ \n]+", " "))


def _normalised(spark: SparkSession, sentences: list[tuple[str, str]]) -> dict[str, str]:
    """Identifier by normalised wording, made by the same expressions as the texts'."""
    rows = spark.createDataFrame(sentences, "id string, wording string").select("id", _plain(F.col("wording")).alias("wording"))
    return {row.wording: row.id for row in rows.collect()}


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", sentences: list[tuple[str, str]] = SENTENCES,
                  rules: list[tuple[str, tuple[str, ...]]] = RULES) -> DataFrame:
    """Licences that every document states.

    Sentences are compared by their words alone, whatever their case, punctuation, line breaks and comment
    signs. Returns one row per document with its key, ``sentences`` (identifiers of the licence sentences in
    it, in order and with repeats) and ``licenses`` (by the order of ``rules``, each once); both are empty for
    null and empty texts and for those without a licence. Other columns are ignored.
    """
    known = _normalised(docs.sparkSession, sentences)
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    found = F.transform(_known_sentences(F.coalesce(F.col(text), F.lit("")), list(known)), lambda x: table[x])
    rows = docs.select(F.col(key), found.alias("sentences"))
    # identifiers between bars; each rule takes its sequences out of what is left
    rest, stated = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")), []
    rows = rows.withColumn("_rest", rest)
    for number, (name, sequence) in enumerate(rules):
        pattern = "||".join(sequence)
        stated.append(F.when(F.col(f"_{number}"), F.lit(name)))
        rows = rows.withColumn(f"_{number}", F.contains("_rest", F.lit(f"|{pattern}|")))
        rows = rows.withColumn("_rest", F.replace("_rest", F.lit(f"|{pattern}|"), F.lit("|/|")))
    return rows.select(key, "sentences", F.array_distinct(F.array_compact(F.array(*stated))).alias("licenses"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in all documents."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
