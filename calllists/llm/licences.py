"""Licences that texts name or quote, by known sentences and ordered rules.

A text is cut into sentences, without comment marks, and each sentence is reduced
to its lower-case words. Known phrases make a sentence one or more identifiers; a
phrase that is denied ("must never be licensed under ...") makes none. Rules are
sequences of identifiers, tried in order at each place, so a full licence text is
recognised before a sentence that it shares with others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Identifiers by normalised sentence, from the public texts of common licences. A star stands for a name.
SENTENCES = {
    "all rights reserved": "reserved",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software"
    " to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
    " and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
    " documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this"
    " software without specific prior written permission": "bsd-names",
    "the name of * may not be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above"
    " copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above"
    " copyright notice and this permission notice appear in all copies": "isc-grant",
    "cc0 1 0 universal": "zero",
    "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "zero",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "how to apply these terms to your new programs": "gnu-advice",
    "how to apply these terms to your new libraries": "gnu-advice",
}
#: GNU licences: short name, long name, versions.
GNU = [
    ("GPL", "gnu general public license", ("2.0", "3.0")),
    ("LGPL", "gnu (?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    ("AGPL", "gnu affero general public license", ("3.0",)),
]
#: How texts call a licence, as patterns of normalised words.
NAMES = {
    "MIT": "(?:mit|expat|mit x11) license",
    "Apache-2.0": "apache (?:software )?license (?:version |v ?)?2(?: 0)?|apache (?:version |v ?)?2(?: 0)? license",
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd) license",
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd) license",
    "ISC": "isc license",
    "MPL-2.0": "mozilla public license (?:version |v ?)?2 0",
} | {
    f"{short}-{version}-{extent}": f"(?:{long}|(?:gnu )?{short.lower()})(?: {short.lower()})?(?: as published by the free software foundation)?(?: either)?"
    f" ?(?:version |v ?)?{version.removesuffix('.0').replace('.', ' ')}(?: 0)?(?! [0-9] )(?: of the license)?{later}"
    for short, long, versions in GNU
    for version in versions
    for extent, later in (("or-later", " or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"), ("only", ""))
} | {
    f"CC-{kind.upper()}-{version}.0": f"(?:a )?(?:cc|creative commons) {words} {version} 0"
    for kind, words in {
        "by": "(?:by|attribution)",
        "by-sa": "(?:by sa|attribution share ?alike)",
        "by-nd": "(?:by nd|attribution no ?deriv[a-z]+)",
        "by-nc": "(?:by nc|attribution non ?commercial)",
        "by-nc-sa": "(?:by nc sa|attribution non ?commercial share ?alike)",
        "by-nc-nd": "(?:by nc nd|attribution non ?commercial no ?deriv[a-z]+)",
    }.items()
    for version in (3, 4)
}
#: Licence and the identifiers it takes, in order, None for other sentences between them; earlier rules go first.
#: A licence that is named is its own identifier.
RULES = [
    # The full text ends with advice on a notice, which grants nothing itself.
    *((f"{short}-{version}-only", (f"{short}-{version}-only", None, "gnu-advice", None, f"{short}-{version}-or-later")) for short, _, versions in GNU for version in versions),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("Apache-2.0", "apache-use", "apache-copy")),
    ("ISC", ("isc-grant",)),
    ("CC0-1.0", ("zero",)),
    ("Unlicense", ("unlicense",)),
    ("all-rights-reserved", ("reserved",)),
    *((name, (name,)) for name in NAMES),
]
#: Every text that names a licence has one of these, and so does every sentence but that of the advice.
HINTS = ("licen", "reserved", "redistribution", "permission", "advertising", "domain", "cc0", "gpl", "cc by", "cc-by", "commons")
_HINT = re.compile(r"licen[sc]e|reserved|redistribution|permission|advertising|domain|cc0|gpl|cc[ -]by|commons|these\s+terms", re.I)
_COMMENT = re.compile(r"^[ \t]*(?:/?\*+/?|//+|#+|--+|;+|%+|<!--)(?=\s|$)", re.M)
_SENTENCE_END = re.compile(r"(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n")
_BETWEEN_WORDS = re.compile(r"[^a-z0-9]+")
_LIST_MARK = re.compile(" *(?:[0-9]{1,2}|[a-z]|i{2,3})? *")
_DENIED = re.compile(" (?:not|never|cannot|nor|no longer|[a-z]+n t) (?:[^ ]+ ){0,5}$")
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\s*]+(?:[ \t]+(?:and|or|with)[ \t]+[^\s*]+)*)", re.I)
_EXCEPTION = re.compile(r"\s+with\s+\S+", re.I)
_TAG_NAME = re.compile(r"[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?", re.I)

_MONTH = "(?:[0-9]+ )?(?:january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{4}"
_GRANTED = "(?:under|subject to|or|and) (?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
_PHRASES = [(words.replace("* ", "(?:[^ ]+ ){1,15}?"), name) for words, name in SENTENCES.items()]
_PHRASES += [(f"{_GRANTED}(?:{words})", name) for name, words in NAMES.items()]
_PHRASES += [(f"(?:(?<=^ )|(?<=^ the )|(?<=^ license ))(?:{words})(?= $| copyright | {_MONTH} )", name) for name, words in NAMES.items()]
_KNOWN = re.compile("(?<= )(?:" + "|".join(f"({words})" for words, _ in _PHRASES) + ")(?= )")
#: Identifiers that mean nothing alone; other tags are kept as written.
_PARTS = {None, *SENTENCES.values()}
_TAGGED = {name.lower(): name for name, _ in RULES} | {
    f"{short}-{version}{mark}".lower(): f"{short}-{version}-{extent}" for short, _, versions in GNU for version in versions for mark, extent in (("", "only"), ("+", "or-later"))
}


def _identifiers(sentence: str, words: str) -> list[str]:
    """What a sentence, also given as its words, stands for. A licence tag names its licences itself."""
    tags = [x for tag in _TAG.findall(sentence) for x in _TAG_NAME.findall(_EXCEPTION.sub("", tag)) if x.lower() not in ("and", "or")]
    known, end = [], 0
    for match in _KNOWN.finditer(words):
        start = match.start()
        if words.startswith(("or ", "and "), start):  # a further licence, which only follows on another
            counts = end > 0 and start == end + 1
        else:
            counts = not _DENIED.search(words[max(0, start - 100) : start])
        if counts:
            known.append(_PHRASES[match.lastindex - 1][1])
            end = match.end()
    return [_TAGGED.get(x.lower(), x) for x in tags] + known


def sentence_identifiers(text: str) -> tuple[int, list[str | None]]:
    """The number of sentences, and the identifiers in order with None for other sentences between them."""
    size = sum(1 for x in _SENTENCE_END.split(text) if x and not x.isspace())
    found: list[str | None] = []
    lowered = text.lower()
    if any(x in lowered for x in HINTS):
        for sentence in _SENTENCE_END.split(_COMMENT.sub("", text)):
            words = _BETWEEN_WORDS.sub(" ", f" {sentence.lower().replace('licence', 'license')} ")
            if names := _identifiers(sentence, words) if _HINT.search(sentence) else []:
                found += names
            elif found and found[-1] and not _LIST_MARK.fullmatch(words):
                found.append(None)
    return size, found


def licences(identifiers: list[str | None]) -> list[str]:
    """Licences that the rules find, in order of first appearance."""
    found, at = [], 0
    while at < len(identifiers):
        unnamed = None if identifiers[at] in _PARTS else identifiers[at]
        name, size = next(((n, len(r)) for n, r in RULES if tuple(identifiers[at : at + len(r)]) == r), (unnamed, 1))
        if name:
            found.append(name)
        at += size
    return list(dict.fromkeys(found))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, known = [], [], []
        for text in batch["text"].to_pylist():
            size, identifiers = sentence_identifiers(text or "")
            sizes.append(size)
            known.append(sum(x is not None for x in identifiers))
            names.append(licences(identifiers))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(names, pa.list_(pa.string()))],
            ["doc_id", "n_sentences", "n_known", "licences"],
        )


def document_licences(documents: DataFrame) -> DataFrame:
    """(doc_id, n_sentences, n_known, licences) for every row of ``documents`` (doc_id, text).

    ``licences`` is empty where none is found; null texts have no sentences.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, "doc_id long, n_sentences long, n_known long, licences array<string>")
