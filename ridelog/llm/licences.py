"""Licence scans by sentence rules, in DataFrame functions only.

A text is reduced to lower-case words, with marks where sentences and lines end. Known
sentences and notices are looked for from one mark to another; lines may break inside
them. Sentences that licences are made of have identifiers; a rule names a licence by
the order in which its sentences follow each other. Sentences in between that belong
to no licence do not disturb a rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How notices begin and what may follow the licence's name in the same sentence.
_OPENING = (
    "(?:(?:(?:this|the|our|all) (?:[a-z0-9]+ ){1,5}(?:is|are) |code )?(?:dual )?(?:made )?(?:licen[sc]ed|released|distributed|available|published)"
    "(?: as open source)? under (?:either (?:of )?)?(?:the )?(?:terms (?:and conditions )?of )?(?:the )?|spdx license identifier )"
)
_ENDING = "(?:please )?(?:see|refer to|read|for (?:more |further )?(?:details|information)|(?:as |which can be )?(?:found|described|stated) in|which (?:is available|accompanies)|at your option) "
# Names of licences in notices, by SPDX identifier.
LICENCE_NAMES = {
    "MIT": ["mit license", "mit licence", "mit"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl v2", "gpl v2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl v3", "gpl v3", "gplv3"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgpl v2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl v3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl v3"],
    "BSD-2-Clause": ["bsd 2 clause license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "new bsd license", "modified bsd license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mpl 2 0"],
    "ISC": ["isc license"],
    "Zlib": ["zlib license", "zlib libpng license"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0", "boost software license"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license v2 0", "eclipse public license 2 0"],
    "CC0-1.0": ["cc0 1 0", "cc0"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
}
# Sentences of full licence texts and file headers, reduced to lower-case words.
SENTENCES = {
    "grant-free": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "keep-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "grant-fee": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "redistribute": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "keep-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "keep-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "no-endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-grant": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "free-software": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "free-software-2": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "mozilla": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "free-software-lesser": "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "free-software-lesser-2": "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "free-software-affero": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "apache-text": "apache license version 2 0 january 2004",
    "gpl-text": "gnu general public license version 3 29 june 2007",
    "gpl-text-2": "gnu general public license version 2 june 1991",
    "lgpl-text": "gnu lesser general public license version 3 29 june 2007",
    "lgpl-text-2": "gnu lesser general public license version 2 1 february 1999",
    "agpl-text": "gnu affero general public license version 3 19 november 2007",
    "mozilla-text": "mozilla public license version 2 0",
    "cc0-text": "cc0 1 0 universal",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost-text": "boost software license version 1 0 august 17th 2003",
    "eclipse-text": "eclipse public license v 2 0",
    "public-domain": "this is free and unencumbered software released into the public domain",
}
# Creative Commons texts differ in the name that this sentence gives them.
_CC_TERMS = {"BY": "", "BY-SA": " sharealike", "BY-NC": " noncommercial", "BY-ND": " noderivatives", "BY-NC-SA": " noncommercial sharealike", "BY-NC-ND": " noncommercial noderivatives"}
SENTENCES |= {
    f"cc-text-{terms}": "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this "
    f"creative commons attribution{name} 4 0 international public license public license"
    for terms, name in _CC_TERMS.items()
}
# Licences and the sentences that make them up, in order.
RULES = [
    ("MIT", ["grant-free", "keep-notice"]),
    ("ISC", ["grant-fee"]),
    ("BSD-3-Clause", ["redistribute", "keep-source", "keep-binary", "no-endorsement"]),
    ("BSD-2-Clause", ["redistribute", "keep-source", "keep-binary"]),
    ("Apache-2.0", ["apache-grant"]),
    ("GPL-3.0-or-later", ["free-software"]),
    ("GPL-2.0-or-later", ["free-software-2"]),
    ("MPL-2.0", ["mozilla"]),
    ("Unlicense", ["public-domain"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-text"]),
    ("EPL-2.0", ["eclipse-text"]),
    ("LGPL-3.0-or-later", ["free-software-lesser"]),
    ("LGPL-2.1-or-later", ["free-software-lesser-2"]),
    ("AGPL-3.0-or-later", ["free-software-affero"]),
    ("Apache-2.0", ["apache-text"]),
    ("GPL-3.0", ["gpl-text"]),
    ("GPL-2.0", ["gpl-text-2"]),
    ("LGPL-3.0", ["lgpl-text"]),
    ("LGPL-2.1", ["lgpl-text-2"]),
    ("AGPL-3.0", ["agpl-text"]),
    ("MPL-2.0", ["mozilla-text"]),
    ("CC0-1.0", ["cc0-text"]),
    *((f"CC-{terms}-4.0", [f"cc-text-{terms}"]) for terms in _CC_TERMS),
]
# Many texts name their own organisation, or several, here.
_HOLDER, _ANY_HOLDER = "the name of the copyright holder nor", "the name of [a-z0-9]+(?: [a-z0-9]+){0,15}? nor"
# A text that says none of this holds no known sentence.
_HINT = r"(?i)licen[sc]e|permission|redistribution|copyright|public domain|free software|cc0|(?:ed|available|source)\W+under"
_END = r"\n\s*\n|(?<!Inc|Ltd|Corp|Co)\.(?![A-Za-z0-9])|(?<=conditions are met|following conditions|following restrictions):"
# Marks for the end of a sentence and of a line, and what may stand between two words of a sentence.
_STOP, _LINE = "\x01", "\x02"
_GAP = f" (?:{_LINE} )?"


def notice_names() -> dict[str, str]:
    """SPDX identifier of every licence name that may stand in a notice, SPDX identifiers themselves included."""
    names = {name: licence for licence, known in LICENCE_NAMES.items() for name in known}
    names |= {re.sub("[^a-z0-9]+", " ", licence.lower()): licence for licence in [*LICENCE_NAMES, *(name for name, _ in RULES)]}
    gnu = {name: licence for name, licence in names.items() if "GPL" in licence and not licence.endswith("later")}
    later = {f"{name} {words}": f"{licence}-or-later" for name, licence in gnu.items() for words in ("or later", "or any later version", "or at your option any later version")}
    return names | later | {f"{name} only": licence for name, licence in gnu.items()}


def _any_of(texts: Iterable[str]) -> str:
    return f"(?:{'|'.join(sorted(texts, key=len, reverse=True))})"


def marked_words(text: Column) -> Column:
    """A text as lower-case ASCII words, one space apart, with marks where sentences and lines end."""
    marked = F.regexp_replace(F.regexp_replace(text, _END, f" {_STOP} "), r"\n", f" {_LINE} ")
    words = F.regexp_replace(F.lower(marked), f"[^a-z0-9{_STOP}{_LINE}]+", " ")
    return F.concat(F.lit(f"{_STOP} "), F.trim(words), F.lit(f" {_STOP}"))


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences and notices of a text, in order."""
    names = notice_names()
    name, end = _any_of(names), f"(?= (?:[{_STOP}{_LINE}]|{_ENDING}))"
    notice = f"{_OPENING}{name}(?: (?:and|or) (?:the )?{name})*"
    sentence = _any_of(SENTENCES.values()).replace("this program is free", "this (?:program|library|software|file) is free").replace(_HOLDER, _ANY_HOLDER)
    pattern = f"(?<=[{_STOP}{_LINE}] )" + f"(?:{sentence}|{notice}){end}".replace(" ", _GAP)
    found = F.regexp_extract_all(marked_words(text), F.lit(pattern), F.lit(0))

    def identified(words: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(words, f"{_LINE} ", ""), "^this (?:library|software|file) is free", "this program is free")
        plain = F.regexp_replace(plain, f"^neither {_ANY_HOLDER}", f"neither {_HOLDER}")
        named = F.regexp_extract_all(F.regexp_replace(plain, f"^{_OPENING}", ""), F.lit(rf"\b{name}\b"), F.lit(0))
        notices = F.transform(named, lambda n: F.concat(F.lit("notice:"), F.element_at(_table(names), n)))
        sentence = F.element_at(_table({text: key for key, text in SENTENCES.items()}), plain)
        return F.when(sentence.isNotNull(), F.array(sentence)).otherwise(notices)

    return F.flatten(F.transform(found, identified))


def _table(pairs: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in pairs.items() for x in pair))


def licences(sentences: Column) -> Column:
    """Licences whose rules the identifiers of a text follow, sorted, each once.

    A rule that is the beginning of a longer one counts only where the longer one does not hold.
    """
    order = F.concat(F.lit(" "), F.array_join(F.filter(sentences, lambda s: ~s.startswith("notice:")), " "), F.lit(" "))

    def follows(rule: list[str]) -> Column:
        return F.contains(order, F.lit(f" {' '.join(rule)} "))

    longer = [[r for _, r in RULES if len(r) > len(rule) and r[: len(rule)] == rule] for _, rule in RULES]
    full = [F.when(reduce(lambda a, r: a & ~follows(r), more, follows(rule)), F.lit(name)) for (name, rule), more in zip(RULES, longer, strict=True)]
    notices = F.transform(F.filter(sentences, lambda s: s.startswith("notice:")), lambda s: F.substr(s, F.lit(len("notice:") + 1), F.length(s)))
    return F.array_sort(F.array_distinct(F.concat(notices, F.array_compact(F.array(*full)))))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: its id, ``licences`` found (SPDX identifiers) and the ``sentences`` recognised, in order.

    Null and empty texts and texts without a licence get empty lists; repeated rows come
    back repeated; other columns are ignored.
    """
    none = F.array().cast("array<string>")
    found = F.when(F.col(text_col).rlike(_HINT), known_sentences(F.col(text_col))).otherwise(none)
    return docs.select(id_col, F.coalesce(found, none).alias("sentences")).select(id_col, licences(F.col("sentences")).alias("licences"), "sentences")
