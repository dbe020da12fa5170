"""Recognise licence notices by the sequence of their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences; what remains of a text is the short sequence of their identifiers.
A licence is found if its rule, an ordered list of identifiers, appears in that
sequence.  All steps are built-in functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licences and their notices, by identifier.  Case, punctuation and spacing don't matter.
SENTENCES = {
    "apache_notice": "Licensed under the Apache License, Version 2.0",
    "apache_header": "Licensed under the Apache License, Version 2.0 (the License)",
    "apache_use": "you may not use this file except in compliance with the License",
    "mit_notice": "Released under the MIT License",
    "mit_short": "Licensed under the MIT License",
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit_notice_kept": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl2_notice": "This work is licensed under the GNU General Public License, version 2",
    "gpl3_notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl_free": "This program is free software",
    "gpl2_terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl2_version": "either version 2 of the License, or (at your option) any later version",
    "gpl3_terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd_names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl2_only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "lgpl_terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl21_version": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl3_terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3_terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2_notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v2.0",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc_older": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense_grant": "This is free and unencumbered software released into the public domain",
    "cc_by": "Licensed under CC BY 4.0",
    "cc_by_sa": "Licensed under CC BY-SA 4.0",
    "cc_by_nc": "Licensed under CC BY-NC 4.0",
}


def _gnu(name: str, short: str, version: str) -> list[str]:
    return [f"{n}{v}{version}" for n in (f"GNU {name}", name, f"GNU {short}", short) for v in (" version ", " v", "v", " ")]


#: Names by which notices such as "This project is licensed under the ... License" call a licence.
NAMES = {
    "Apache-2.0": ["Apache License version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache version 2.0", "Apache v2.0"],
    "MIT": ["MIT"],
    "GPL-2.0": [x for v in ("2", "2.0") for x in _gnu("General Public License", "GPL", v)],
    "GPL-3.0": [x for v in ("3", "3.0") for x in _gnu("General Public License", "GPL", v)],
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": [x for v in ("3", "3.0") for x in _gnu("Lesser General Public License", "LGPL", v)],
    "AGPL-3.0": [x for v in ("3", "3.0") for x in _gnu("Affero General Public License", "AGPL", v)],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "MPL-2.0": ["Mozilla Public License version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0"],
    "ISC": ["ISC"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
}

#: A normalised notice that names a licence; its group is the name.
NOTICE = (
    r"^(?:(?:this|the|these|all|our)(?: (?!not |never )[a-z0-9]+){0,4} (?:is|are) )?(?:(?:dual|dually|multi) )?(?:licensed|released|distributed|published|available|made available) "
    r"under (?:the terms of )?(?:either |both )?(?:of )?(?:the |an? )?(.+?)(?: or (?:any )?later(?: version)?| only)?(?: licen[cs]es?)?(?: (?:see|https?) .*)?$"
)
#: What stands between the names of a notice that offers several licences, and what may follow each name.
BETWEEN = r" (?:and|or) (?!(?:any )?later)(?:the |an? )?"
AFTER = r"(?: or (?:any )?later(?: version)?| only)?(?: licen[cs]es?)?(?: with .*)?$"

#: Wordings that differ from text to text, and the fixed ones that take their place before sentences are parted.
FIXED = {
    r"(?i)</?(?:p|div|li|td|th|tr|h[1-6]|br|pre|blockquote|footer|header|section)(?:\s[^<>]{0,500})?/?>": "\n\n",
    r"</?[A-Za-z][^<>]{0,500}>": " ",
    r"(?is)\bneither\W+the\W+names?\W+of\W(?:(?!\n\s*\n).){1,500}?\Wnor\W+the\W+names\W+of\W+(?:its|their|any)\W+contributors\b": "Neither the name of the copyright holder nor the names of its contributors",
    r"(?i)\bv\.\s+(?=[0-9])": "v",
    r"(?i)\bSPDX-License-Identifier:[ \t]*": "\n\nLicensed under ",
}

#: Licence rules, each with one or more ways to meet it: identifiers that follow each other
#: in this order, where other licence sentences may stand between them.  After "no", the last one
#: must not follow before the first one stands there again.
RULES = {
    "Apache-2.0": [["apache_notice"], ["apache_header", "apache_use"]],
    "MIT": [["mit_notice"], ["mit_short"], ["mit_grant", "mit_notice_kept"]],
    "GPL-2.0": [["gpl2_notice"], ["gpl_free", "gpl2_terms", "gpl2_version"], ["gpl2_only"]],
    "GPL-3.0": [["gpl3_notice"], ["gpl_free", "gpl3_terms"]],
    "BSD-2-Clause": [["bsd_grant", "bsd_source", "bsd_binary", "no", "bsd_names"]],
    "BSD-3-Clause": [["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]],
    "LGPL-2.1": [["lgpl_terms", "lgpl21_version"]],
    "LGPL-3.0": [["lgpl3_terms"]],
    "AGPL-3.0": [["agpl3_terms"]],
    "MPL-2.0": [["mpl2_notice"]],
    "ISC": [["isc_grant"], ["isc_older"]],
    "Unlicense": [["unlicense_grant"]],
    "CC0-1.0": [],
    "CC-BY-4.0": [["cc_by"]],
    "CC-BY-SA-4.0": [["cc_by_sa"]],
    "CC-BY-NC-4.0": [["cc_by_nc"]],
}

#: Each known sentence holds one of these; texts without them are not split.
HINTS = r"(?i)licen[cs]e|software|redistribution|(?:released|distributed|published|available)\s+under"

STOP = r"[.!?;:](?=\s|$)|\n\s*\n"


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, `sentences` (identifiers in the order of the text) and `licenses` (sorted names of the rules met).

    A sentence may run over line ends or end there: both the whole stretch up to
    the next stop or empty line and each of its lines are looked up.  Null and
    empty texts have two empty lists.  Every row gives one row, repeated rows
    and rows without a doc_id included.
    """
    text = F.col("text").cast("string")
    found = docs.select(F.col("doc_id").cast("long"), F.when(text.rlike(HINTS), _identifiers(text)).alias("sentences"))
    found = found.withColumn("sentences", F.coalesce("sentences", F.array().cast("array<string>")))
    trail = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    met = {name: _any(trail.rlike(_trail(way)) for way in [*ways, [_named(name)]]) for name, ways in RULES.items()}
    names = F.array(*(F.when(condition, F.lit(name)) for name, condition in met.items()))
    return found.withColumn("licenses", F.sort_array(F.array_compact(names)))


def _trail(way: list[str]) -> str:
    """A pattern for the identifiers of a text, each between two spaces."""
    if "no" not in way:
        return ".*".join(f" {x} " for x in way)
    same_notice = f"(?:(?! {way[0]} ).)*"
    return same_notice.join(f" {x} " for x in way[:-2]) + f"(?!{same_notice} {way[-1]} )"


def _any(conditions) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


def _normalised(sentence: str) -> str:
    """The form in which sentences are compared: lower-case letters and digits with single spaces."""
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def _named(licence: str) -> str:
    """The identifier of a notice that calls a licence by its name."""
    return "named_" + _normalised(licence).replace(" ", "_")


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences, in the order of the text."""
    known = {_normalised(sentence): name for name, sentence in SENTENCES.items()}
    exact = list(known)
    known |= {f"under {_normalised(name)}": _named(licence) for licence, names in NAMES.items() for name in names}
    for wording, fixed in FIXED.items():
        text = F.regexp_replace(text, wording, fixed)
    stretches = F.transform(F.split(text, STOP), lambda s: F.btrim(s, F.lit(" \t\r\n")))
    read = F.flatten(F.transform(stretches, lambda s: F.when(s.contains("\n"), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s))))
    sentences = F.transform(read, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    sentences = F.transform(sentences, lambda s: F.when(s.contains(" under ") & ~s.isin(exact), F.regexp_replace(s, NOTICE, "under $1")).otherwise(s))
    sentences = F.flatten(F.transform(sentences, lambda s: F.when(s.startswith("under ") & ~s.isin(list(known)), _several(s, list(known))).otherwise(F.array(s))))
    names = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    return F.transform(F.filter(sentences, lambda s: s.isin(list(known))), lambda s: F.element_at(names, s))


def _several(notice: Column, known: list[str]) -> Column:
    """A notice for each of the licences that one names together, none if any of them is unknown."""
    each = F.transform(F.split(F.substr(notice, F.lit(7)), BETWEEN), lambda name: F.concat(F.lit("under "), F.regexp_replace(name, AFTER, "")))
    return F.when(F.forall(each, lambda name: name.isin(known)), each).otherwise(F.array().cast("array<string>"))
