"""Licences stated in texts, by known sentences and the order they stand in.

Each sentence that speaks of rights is normalised and searched for known
licence sentences, which have identifiers.  The identifiers of a text, in order,
are then matched against licence rules, the most specific first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a text or sentence must mention to be looked at: each of SENTENCES needs one of these words, which no line break can split.
TRIGGER = r"(?i)\bcc|commons|licen[cs]e|permission|copyright|[(]c[)]|redistribution|neither|provided|domain|reserved|gpl"

#: Where sentences end: at .!? before a space, at a blank line (a comment's mark may stand in it) and before a list item.
_ENDS = r"(?<=[.!?])\s+|\n[ \t\r]*(?:[#*;%>|!]+|//+|--+)?[ \t\r]*(?=\n)|\n(?=[ \t]*(?:[-\u2022]|[0-9]{1,2}[.)]|[(][0-9a-z][)])[ \t])"

_CREATIVE = ("by-nc-sa", "by-nc-nd", "by-nc", "by-nd", "by-sa", "by")
_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_GNU = r"(?:gnu )?(?:the )?(?:gnu )?"
_CREATIVE_WORDS = {"by": "attribution", "nc": "non-?commercial", "sa": "share[ -]?alike", "nd": "no[ -]?deriv(?:ative)?s"}


def _creative(kind: str, version: str) -> str:
    """Pattern of a Creative Commons licence by its short name, its link or its long name."""
    parts = kind.split("-")
    short, long = "[ -]".join(parts), "[ -]+".join(_CREATIVE_WORDS[part] for part in parts)
    return rf"(?:(?:\bcc|licenses)[ -]{short}|{long})[ -]{version.replace('.', '[.]')}"


#: Known sentences: identifier and pattern of the normalised sentence (lower case, single spaces), tried in order.
SENTENCES: tuple[tuple[str, str], ...] = (
    *((f"cc-{kind}-{version}", _creative(kind, version)) for kind in _CREATIVE for version in _VERSIONS),
    ("cc0", r"\bcc0\b|creative commons zero|publicdomain zero 1"),
    ("agpl-3", r"affero general public licen[cs]e,? (?:as published .*)?(?:version |v)3|\bagpl ?v3"),
    ("lgpl-3-later", r"lesser general public licen[cs]e.*(?:version |v)3.*any later version"),
    ("lgpl-2.1-later", r"lesser general public licen[cs]e.*(?:version |v)2[.]1.*any later version"),
    ("lgpl-2-later", r"library general public licen[cs]e.*(?:version |v)2.*any later version"),
    ("lgpl-3", rf"{_GNU}lesser general public licen[cs]e,? (?:as published .*)?(?:version |v)3|\blgpl ?v3"),
    ("lgpl-2.1", rf"{_GNU}lesser general public licen[cs]e,? (?:as published .*)?(?:version |v)2[.]1|\blgpl ?v2[.]1"),
    ("lgpl-2", r"library general public licen[cs]e,? .*(?:version |v)2"),
    ("gpl-3-later", r"general public licen[cs]e.*(?:version |v)3.*any later version|\bgpl ?v3(?:[+]| or later)"),
    ("gpl-2-later", r"general public licen[cs]e.*(?:version |v)2.*any later version|\bgpl ?v2(?:[+]| or later)"),
    ("gpl-3", r"general public licen[cs]e,? .*(?:version |v)3|\bgpl ?v3"),
    ("gpl-2", r"general public licen[cs]e,? .*(?:version |v)2|\bgpl ?v2"),
    ("apache-2", r"apache licen[cs]e,? (?:version |v)?2(?:[.]0)?\b"),
    ("mozilla-2", r"mozilla public licen[cs]e,? (?:version |v)?2"),
    ("eclipse-2", r"eclipse public licen[cs]e,?(?: -)? (?:version |v[.]? ?)?2"),
    ("eclipse-1", r"eclipse public licen[cs]e,?(?: -)? (?:version |v[.]? ?)?1"),
    ("boost", r"boost software licen[cs]e"),
    ("mit-name", r"\bmit licen[cs]e"),
    ("mit-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included"),
    ("isc-grant", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee"),
    ("bsd-grant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-names", r"neither the names? of .* may be used to endorse or promote products"),
    ("as-is", r"provided .{0,40}as is"),
    ("public-domain", r"(?:released|dedicated|placed|is) .*public domain"),
    ("spdx:$1", r"spdx-license-identifier: ?([a-z0-9.+-]+)"),  # names the licence itself
    ("reserved", r"all rights reserved"),
    ("copyright", r"copyright|[(]c[)]"),
)

#: Licence rules, the longest sequences first; "?" marks a sentence that may be missing.
RULES: tuple[tuple[str, str], ...] = (
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-names as-is?"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is?"),
    ("MIT", "mit-name? mit-grant mit-notice as-is?"),
    ("ISC", "isc-grant as-is?"),
    ("MIT", "mit-name"),
    ("Apache-2.0", "apache-2"),
    ("MPL-2.0", "mozilla-2"),
    ("AGPL-3.0", "agpl-3"),
    ("LGPL-3.0-or-later", "lgpl-3-later"),
    ("LGPL-2.1-or-later", "lgpl-2.1-later"),
    ("LGPL-2.0-or-later", "lgpl-2-later"),
    ("LGPL-3.0", "lgpl-3"),
    ("LGPL-2.1", "lgpl-2.1"),
    ("LGPL-2.0", "lgpl-2"),
    ("GPL-3.0-or-later", "gpl-3-later"),
    ("GPL-2.0-or-later", "gpl-2-later"),
    ("GPL-3.0", "gpl-3"),
    ("GPL-2.0", "gpl-2"),
    ("EPL-2.0", "eclipse-2"),
    ("EPL-1.0", "eclipse-1"),
    ("BSL-1.0", "boost"),
    ("CC0-1.0", "cc0"),
    *((f"CC-{kind.upper()}-{version}", f"cc-{kind}-{version}") for kind in _CREATIVE for version in _VERSIONS),
    ("public-domain", "public-domain"),
    ("all-rights-reserved", "copyright? reserved"),
)


def _rule_pattern(sequence: str) -> str:
    """Pattern over identifiers that each stand between two spaces' places, as ' a  b '."""
    quoted = lambda i: " " + i.rstrip("?").replace(".", "[.]") + " "
    return "".join(f"(?:{quoted(i)})?" if i.endswith("?") else quoted(i) for i in sequence.split())


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    A sentence may run over several lines, also of a comment, and hold more
    than one known sentence; a mere copyright counts if it holds no other.
    """
    relevant = F.filter(F.split(text, _ENDS), lambda s: s.rlike(TRIGGER))
    plain = lambda s: F.trim(F.regexp_replace(F.regexp_replace(F.lower(s), r"\n[ \t]*(?:[;%>|!]+|--+)", " "), r"[\s\"'*#/]+", " "))
    # what is found gives way to a line with its identifier, which no later pattern reaches across
    marked = lambda s: reduce(lambda rest, known: F.regexp_replace(rest, known[1], f"\n={known[0]}\n"), SENTENCES, s)

    def known(s: Column) -> Column:
        found = F.array_distinct(F.regexp_extract_all(s, F.lit(r"\n=([^\n]*)\n"), F.lit(1)))
        return F.when(F.size(found) > 1, F.array_remove(found, "copyright")).otherwise(found)

    found = F.flatten(F.transform(F.transform(F.transform(relevant, plain), marked), known))
    return F.coalesce(F.when(text.rlike(TRIGGER), found), F.array().cast("array<string>"))


def licences_of(sentences: Column) -> Column:
    """Licences whose rules match the identifiers, each once, in order; a sentence counts for one rule only."""
    line = F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" "))
    for licence, sequence in RULES:
        line = F.regexp_replace(line, _rule_pattern(sequence), f" ={licence} ")
    found = F.filter(F.split(line, " +"), lambda w: w.startswith("=") | w.startswith("spdx:"))
    spelled = F.create_map(*(F.lit(text) for licence in dict(RULES) for text in (licence.lower(), licence)))

    def name(w: Column) -> Column:
        tag = F.regexp_replace(F.regexp_replace(F.substring(w, 6, 100), "-only$", ""), "[+]$", "-or-later")
        return F.when(w.startswith("="), F.substring(w, 2, 100)).otherwise(F.coalesce(F.try_element_at(spelled, tag), F.upper(tag)))

    return F.coalesce(F.when(F.size(sentences) > 0, F.array_distinct(F.transform(found, name))), F.array().cast("array<string>"))


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `sentences` (identifiers) and `licences`.

    Both are empty for null and empty texts and where nothing is known.
    Other columns are left out; repeated rows stay.
    """
    return (docs.select(F.col(id_column), licence_sentences(F.col(text_column)).alias("sentences"))
            .withColumn("licences", licences_of(F.col("sentences"))))
