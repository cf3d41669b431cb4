"""Recognise licence notices by their sentences.

Each sentence of a text is normalised, and the known licence wording in it is replaced
by identifiers.  The resulting sequence of identifiers, in the order of the text, is
matched against rules in order: the first rule whose identifiers stand next to each other names a
licence and uses them up, so that a general rule sees only what special ones left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Other ways to write versions and names, in lower case without punctuation, and the usual one.
SPELLINGS = [
    ("licence", "license"),
    (r"\b([al]?gpl) ?v? ?(?=\d)", "$1 version "),
    (r"\bv ?(?=\d)", "version "),
    (r"\blicense (?=\d)", "license version "),
    (r"\bnot (?:\w+ ){0,2}under\b", "refused"),
]

#: Wording of licence texts and notices, as patterns over normalised sentences.  Earlier ones are taken first.
WORDING = {
    "apache2-title": "apache license version 2 0 january 2004",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl2.1-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl2-title": "mozilla public license version 2 0 1 definitions",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-persons": "to permit persons to whom the software is furnished to do so",
    "mit-conditions": "subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    "isc-notice": "provided that the above copyright notice",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "neither the name of",
    "cc0-waiver": "waived all copyright and related or neighboring rights to",
    "public-domain": "this is free and unencumbered software released into the public domain",
}

#: Names of licences.  They count only after "under" or "subject to" in the same sentence.
NAMES = {
    "apache2": "apache (?:software )?(?:license )?(?:version )?2(?: 0)?",
    "mit0": "mit 0|mit no attribution",
    "mit": "mit license|mit",
    "isc": "isc license",
    "0bsd": "(?:zero clause bsd|bsd zero clause|0bsd)",
    "bsd3": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd2": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "mpl2": "(?:mozilla public license|mpl) (?:version )?2 0",
    "epl1": "(?:eclipse public license|epl) (?:version )?1 0",
    "epl2": "(?:eclipse public license|epl) (?:version )?2 0",
    "agpl": "(?:gnu )?affero general public license|agpl",
    "lgpl": "(?:gnu )?(?:lesser|library) general public license|lgpl",
    "gpl": "(?:gnu )?general public license|gpl",
    "version-2.1": "version 2 1",
    "version-2": "version 2(?: 0)?",
    "version-3": "version 3(?: 0)?",
    "later": "any later version|or later",
    "cc0": "cc0(?: 1 0)?",
}

#: Identifier sequences and the licence they stand for; the first match counts.
RULES = [
    ("mit-grant mit-persons mit-conditions", "MIT"),
    ("mit-grant mit-notice", "MIT"),
    ("mit-grant mit-persons", "MIT-0"),
    ("mit-grant", "MIT"),
    ("isc-grant isc-notice", "ISC"),
    ("isc-grant", "0BSD"),
    ("bsd-grant bsd-source bsd-binary bsd-names", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary", "BSD-2-Clause"),
    ("apache2-title", "Apache-2.0"),
    ("gpl2-title", "GPL-2.0"),
    ("gpl3-title", "GPL-3.0"),
    ("lgpl2.1-title", "LGPL-2.1"),
    ("lgpl3-title", "LGPL-3.0"),
    ("agpl3-title", "AGPL-3.0"),
    ("mpl2-title", "MPL-2.0"),
    ("apache2", "Apache-2.0"),
    ("mit0", "MIT-0"),
    ("mit", "MIT"),
    ("isc", "ISC"),
    ("0bsd", "0BSD"),
    ("bsd3", "BSD-3-Clause"),
    ("bsd2", "BSD-2-Clause"),
    *((f"{name} version-{version}{later}", f"{name.upper()}-{version if '.' in version else version + '.0'}-{which}")
      for later, which in ((" later", "or-later"), ("", "only"))
      for name, version in (("lgpl", "2.1"), ("lgpl", "3"), ("lgpl", "2"), ("agpl", "3"), ("gpl", "2"), ("gpl", "3"))),
    ("mpl2", "MPL-2.0"),
    ("epl1", "EPL-1.0"),
    ("epl2", "EPL-2.0"),
    ("cc0-waiver", "CC0-1.0"),
    ("cc0", "CC0-1.0"),
    ("public-domain", "Unlicense"),
]

#: Creative Commons licences: their elements in short and in full.
_CC = {"by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives",
       "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial", "by-nd": "attribution noderivatives",
       "by": "attribution"}
for _short, _full in _CC.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _id = f"cc-{_short}-{_version}"
        NAMES[_id] = f"(?:cc {_short.replace('-', ' ')}|creative commons {_full}) {_version.replace('.', ' ')}"
        RULES.append((_id, _id.upper()))

#: Every wording that can name a licence has one of these words.
_HINT = r"licen[sc]e|permission|redistribution|unencumbered|waived|\b(?:cc0|[al]?gpl)|neither the name of|copyright notice|\bcc by\b|\bunder\b.*\b(?:mit|bsd|0bsd|apache|mpl|epl)\b"
#: The same for texts with punctuation and line breaks.
_TEXT_HINT = r"licen[sc]e|permission|redistribution|unencumbered|waived|cc0|gpl|\bcc[ -]by\b|under"
#: An expression after an SPDX tag, and the licences and exceptions in it.
_SPDX = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
_SPDX_NAME = r"(?i)(?:WITH[ \t]+)?[a-z0-9][\w.+-]*[\w+]"


def licence_phrases(text: Column) -> Column:
    """Identifiers of the licence wording in a text, in its order.

    Sentences end at a full stop, question or exclamation mark before white
    space (but not between "v." and a number), or at a blank line; other line breaks and comment signs are spacing.
    """
    sentences = F.split(text, r"(?<!\b[vV])[.!?]+(?=\s|$)|(?<=\b[vV])\.(?=\s|$)(?![^\p{L}\p{N}]*\p{N})|\n\s*\n")
    plain = F.transform(sentences, lambda s: F.concat(F.lit(" "), F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "), F.lit(" ")))
    found = F.flatten(F.transform(F.filter(plain, lambda s: s.rlike(_HINT)), _identifiers))
    return F.when(F.lower(text).rlike(_TEXT_HINT), found).otherwise(F.array().cast("array<string>"))


def _identifiers(sentence: Column) -> Column:
    """Identifiers in one normalised sentence.  Names count once the sentence grants something."""
    for pattern, usual in SPELLINGS:
        sentence = F.regexp_replace(sentence, pattern, usual)
    for name, pattern in WORDING.items():
        sentence = F.regexp_replace(sentence, rf"\b(?:{pattern})\b", f"<{name}>")
    sentence = F.regexp_replace(sentence, r"\b(?:under|subject to)\b", "<+>")
    sentence = F.regexp_replace(sentence, r"\brefused\b", "<->")
    for name, pattern in NAMES.items():
        sentence = F.regexp_replace(sentence, rf"(?<![<\w-])(?:{pattern})\b(?![^<]*>)", f"<={name}>")
    marks = F.regexp_extract_all(sentence, F.lit("<([^>]+)>"), F.lit(1))
    none = F.struct(F.lit(False).alias("granted"), F.array().cast("array<string>").alias("out"))
    named = lambda mark: mark.startswith("=")
    return F.aggregate(
        marks, none,
        lambda state, mark: F.when(mark.isin("+", "-"), F.struct((mark == "+").alias("granted"), state["out"].alias("out")))
        .when(named(mark) & ~state["granted"], state)
        .otherwise(F.struct(state["granted"].alias("granted"),
                            F.array_append(state["out"], F.regexp_replace(mark, "^=", "")).alias("out"))),
        lambda state: state["out"])


def matched_rules(phrases: Column) -> Column:
    """Names of the licences whose rules match a sequence of identifiers."""
    rules = F.array(*(F.struct(F.lit(f" {s.replace(' ', '  ')} ").alias("ids"), F.lit(name).alias("name"))
                      for s, name in RULES))
    start = F.struct(F.concat(F.lit(" "), F.array_join(phrases, "  "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("names"))
    return F.aggregate(
        rules, start,
        lambda state, rule: F.when(F.contains(state["left"], rule["ids"]), F.struct(
            F.replace(state["left"], rule["ids"], F.lit(" | ")).alias("left"),
            F.array_union(state["names"], F.array(rule["name"])).alias("names"))).otherwise(state),
        lambda state: state["names"])


def tagged_licences(text: Column) -> Column:
    """Names of the licences in the SPDX tags of a text, without exceptions to them."""
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)),
                                  lambda tag: F.regexp_extract_all(tag, F.lit(_SPDX_NAME), F.lit(0))))
    return F.array_distinct(F.filter(names, lambda n: ~n.rlike(r"(?i)^(or|and|with[ \t].*|none|noassertion)$")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id, licences (names in the order of the rules, then those of SPDX tags) and phrases of every row of ``docs``.

    Texts without a licence, NULL and empty ones included, have empty arrays.
    Other columns are ignored and repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), licence_phrases(text).alias("phrases"),
                        F.when(F.contains(F.lower(text), F.lit("spdx-")), tagged_licences(text))
                        .otherwise(F.array().cast("array<string>")).alias("tagged"))
            .select("doc_id", F.array_union(F.when(F.size("phrases") > 0, matched_rules(F.col("phrases")))
                                            .otherwise(F.array().cast("array<string>")), "tagged").alias("licences"), "phrases"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of all documents in ``base``."""
    return scan_licences(spark.read.parquet(f"{base}/documents.parquet"))
