"""Licences of documents, recognised from their sentences.

Each sentence is normalised and compared with the known licence sentences, which may be wrapped
over lines.  What is found gives a sequence of identifiers per document, and licences are told
by ordered rules on sequences.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.expressions import let

#: Licences by identifier, as notices name them.  All patterns here are for lower case text with
#: single spaces for all but letters and digits.
NAMES = {
    "apache-2.0": "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?",
    "mit": "(?:mit|expat)",
    "isc": "isc",
    "bsd-2-clause": "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: simplified)?",
    "bsd-3-clause": "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: new or revised)?",
    "mpl-2.0": "(?:mozilla public license|mpl)(?: version| v)? ?2 0",
    "gpl-2.0": "(?:gnu general public license|gnu gpl|gpl)(?: version| v)? ?2(?: 0)?",
    "gpl-3.0": "(?:gnu general public license|gnu gpl|gpl)(?: version| v)? ?3(?: 0)?",
    "lgpl-2.1": "(?:gnu lesser general public license|gnu lgpl|lgpl)(?: version| v)? ?2 1",
    "lgpl-3.0": "(?:gnu lesser general public license|gnu lgpl|lgpl)(?: version| v)? ?3(?: 0)?",
    "agpl-3.0": "(?:gnu affero general public license|gnu agpl|agpl)(?: version| v)? ?3(?: 0)?",
    "bsl-1.0": "(?:boost(?: software)?(?: license)?|bsl)(?: version| v)? ?1 0",
    "unlicense": "unlicense",
    "cc0-1.0": "(?:creative commons )?(?:cc0|zero)(?: v)? ?1 0(?: universal)?",
}
for _code, _words in {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}.items():
    for _version in ("3.0", "4.0"):
        _name = f"(?:(?:creative commons )?{_words}|(?:cc|creative commons) {_code.replace('-', ' ')})"
        NAMES[f"cc-{_code}-{_version}"] = f"{_name} {_version.replace('.', ' ')}(?: international| unported)?"

_UNDER = (
    "(?:(?:this|the) (?:\\w+ ){1,6}(?:is|are) )?(?:dual )?(?:licensed|released|distributed|published|available|made available) under "
    "(?:an? |the )?(?:terms of (?:the )?)?"
)
_TAG = "(?:spdx licen[sc]e identifier |licen[sc]e )"
_SEE = "(?: see (?:the )?(?:\\w+ ){1,4}for (?:more )?(?:details|information))?"
_LATER = " (?:or|and)(?: at your option)?(?: any)? (?:later|newer)(?: version)?"
_GNU = {"gpl": "general public license", "lgpl": "lesser general public license", "agpl": "affero general public license"}
_GNU_TERMS = "(?:this \\w+ is free software )?you (?:can|may) redistribute it and or modify it under the terms of the gnu "
_FSF = "(?: as published by the free software foundation)?"
_VERSION = "(?:either )?version"

#: Sentences of notices and licence texts by identifier.  Texts are cut after ``.;:!?`` and white space.
SENTENCES = (
    {f"{i}-notice": f"(?:{_UNDER}|{_TAG}){name}(?: only)?(?: public)?(?: licen[sc]e)?(?: the license)?{_SEE}" for i, name in NAMES.items()}
    | {f"{i}-or-later-notice": f"(?:{_UNDER}|{_TAG}){name}(?: licen[sc]e)?{_LATER}{_SEE}" for i, name in NAMES.items() if "gpl" in i}
    | {f"{i}-terms": f"{_GNU_TERMS}{name}{_FSF}" for i, name in _GNU.items()}
    | {
        f"{i}-{version}{later}-terms": f"{_GNU_TERMS}{_GNU[i]}(?:{_FSF} {_VERSION} {number}(?: of the license)?|(?: {_VERSION})? {number}(?: of the license)?{_FSF}){ending}"
        for i, version in (("gpl", "2.0"), ("gpl", "3.0"), ("lgpl", "2.1"), ("lgpl", "3.0"), ("agpl", "3.0"))
        for number in [version.removesuffix(".0").replace(".", " ")]
        for later, ending in (("", "(?: only)?"), ("-or-later", _LATER))
    }
    | {
        f"gnu-{version}{later}": f"{_VERSION} {version.removesuffix('.0').replace('.', ' ')} of the license{ending}"
        for version in ("2.0", "2.1", "3.0")
        for later, ending in (("", "(?: only)?"), ("-or-later", _LATER))
    }
    | {
        "apache-2.0-compliance": "you may not use this file except in compliance with the license",
        "apache-2.0-title": "apache license version 2 0 january 2004",
        "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software"
        "(?: and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge"
        " publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions)?",
        "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
        "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "bsd-endorsement": "(?:3 )?neither the names? of (?:\\w+ ){1,12}may be used to endorse or promote products derived from this software without specific prior written permission",
        "mpl-2.0-copy": "if a copy of the mpl was not distributed with this file you can obtain one at https? (?:www )?mozilla org mpl 2 0",
        "unlicense-grant": "this is free and unencumbered software released into the public domain",
        "bsl-1.0-title": "boost software license version 1 0 august 17th 2003",
        "mpl-2.0-title": "mozilla public license version 2 0",
        "gpl-2.0-title": "gnu general public license version 2 june 1991",
        "gpl-3.0-title": "gnu general public license version 3 29 june 2007",
        "lgpl-2.1-title": "gnu lesser general public license version 2 1 february 1999",
        "lgpl-3.0-title": "gnu lesser general public license version 3 29 june 2007",
        "agpl-3.0-title": "gnu affero general public license version 3 19 november 2007",
    }
    | {f"{i}-title": f"{name} public license" for i, name in NAMES.items() if i.startswith("cc-")}
)


#: Any known sentence holds one of these.
HINTS = ["licen", "permi", "distribut", "under", "public domain"]


def _rules() -> list[tuple[str, str]]:
    rules = []
    for i in ("gpl-3.0", "gpl-2.0", "lgpl-3.0", "lgpl-2.1", "agpl-3.0"):
        family, version = i.split("-")
        for later, name in (("-or-later", f"{i.upper()}-or-later"), ("", f"{i.upper()}-only")):
            title = "" if later else f"|{i}-title"
            rules.append((name, f" (?:{i}{later}-notice|{i}{later}-terms|{family}-terms gnu-{version}{later}{title}) "))
    rules += [
        ("Apache-2.0", " apache-2.0-"),
        ("MIT", " mit-"),
        ("ISC", " isc-"),
        ("BSD-3-Clause", " (?:bsd-3-clause-notice|bsd-grant bsd-endorsement) "),
        ("BSD-2-Clause", " (?:bsd-2-clause-notice|bsd-grant(?! bsd-endorsement)) "),
        ("MPL-2.0", " mpl-2.0-"),
        ("BSL-1.0", " bsl-1.0-"),
        ("Unlicense", " unlicense-"),
    ]
    return rules + [(i.upper(), f" {i}-(?:notice|title) ") for i in NAMES if i.startswith("cc")]


#: Rules in order: a licence, and what the sequence of identifiers must hold for it.
RULES = _rules()


def _identifiers(text: Column) -> Column:
    # A line without letters and digits ends a sentence.  Within one, a known sentence must begin
    # and end with a line, but may go over several.  What follows ``License:`` belongs to it.
    sentences = F.split(F.lower(text), r"(?<=[.;:!?])(?<!licen[sc]e:|licen[sc]e-identifier:)\s+|\n[^\p{L}\p{N}\n]*+\n")
    hints = F.filter(sentences, lambda s: s.rlike("|".join(HINTS)))
    lines = F.transform(hints, lambda s: F.regexp_replace(F.regexp_replace(s, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", "\n"))

    def known(s: Column) -> Column:
        return F.array_compact(F.array(*[F.when(s.rlike(_over_lines(pattern)), F.lit(i)) for i, pattern in SENTENCES.items()]))

    some = let(F.lower(text), lambda whole: reduce(or_, [F.contains(whole, F.lit(hint)) for hint in HINTS]))
    return F.when(some, F.flatten(F.transform(lines, known)))


def _over_lines(pattern: str) -> str:
    return "(?m)^ ?(?:" + pattern.replace(" ", "[ \\n]") + ") ?$"


def find_licenses(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, sentence_ids, licenses`` of every document.

    ``licenses`` are those of all matching rules, in the rules' order, each once.  Texts that are
    null or hold no known sentence have none.  Repeated rows are judged each for itself; other
    columns are ignored.
    """
    found = documents.select("doc_id", F.coalesce(_identifiers(F.col("text").cast("string")), F.array().cast("array<string>")).alias("sentence_ids"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    matched = [F.when(sequence.rlike(rule), F.lit(name)) for name, rule in RULES]
    return found.withColumn("licenses", F.array_distinct(F.array_compact(F.array(*matched))))
