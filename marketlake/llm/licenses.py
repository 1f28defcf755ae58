"""Licences named or quoted in texts, recognised sentence by sentence.

Sentences are brought to one form: lower-case letters and digits with single spaces.
Each yields the identifiers of the licences it names and of the known licence sentences
it holds. The identifiers of a document, in order, are then matched against ``RULES``; the first rule
that fits takes its sentences away, so that a full licence text is not also reported as
the shorter ones it contains.

The result has a row for each document with a known sentence: ``doc_id``, ``licences``
(in the order of the rules, empty when the sentences make up no licence) and
``sentences``, the identifiers. Null and empty texts have none. Repeated rows are
reported each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Names and version of the GNU licences.
GNU = {
    "AGPL-3.0": ("affero general public license|agpl", "3"),
    "LGPL-2.0": ("(library|lesser) general public license|lgpl", "2(?! 1)"),
    "LGPL-2.1": ("lesser general public license|lgpl", "2 1"),
    "LGPL-3.0": ("lesser general public license|lgpl", "3"),
    "GPL-2.0": ("general public license|gpl", "2"),
    "GPL-3.0": ("general public license|gpl", "3"),
}
#: What follows a version when later ones may be chosen as well.
LATER = r"( 0)?( of the license)? or( at your option)?( any)? later\b"


def gnu_name(name: str, version: str) -> str:
    """The version stands after the name or its publisher, or before the name."""
    publisher = r"( as published by the free software foundation( inc)?)?"
    return (rf"((gnu )?({name}){publisher}( either)?( version| v)? ?v?{version}"
            rf"|(either )?version {version}( 0)? of the (gnu )?({name}){publisher})\b")


#: Short and long terms of the Creative Commons licences. Before 4.0, blanks and order vary.
COMMONS = {
    "BY-NC-SA": ("by nc sa", "attribution non ?commercial share ?alike"),
    "BY-NC-ND": ("by (nc nd|nd nc)", "attribution (non ?commercial no ?deriv(ative)?s( works)?"
                                     "|no ?deriv(ative)?s( works)? non ?commercial)"),
    "BY-NC": ("by nc", "attribution non ?commercial"),
    "BY-SA": ("by sa", "attribution share ?alike"),
    "BY-ND": ("by nd", "attribution no ?deriv(ative)?s( works)?"),
    "BY": ("by", "attribution"),
}
COMMONS_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0"]


def commons_name(short: str, long: str, version: str) -> str:
    between = rf"( licen[cs]e| international| unported| generic| version| cc ({short})){{0,3}}"
    return rf"(cc|creative commons) ({short}|{long}){between} {version}"


#: How texts name the other licences, as patterns over the common form.
OTHER_NAMES = {
    "Apache-2.0": r"apache( software)?( license)?( version| v)? ?v?2 0",
    "MPL-2.0": r"(mozilla public license|mpl)( version| v)? ?v?2 0",
    "EPL-2.0": r"(eclipse public license|epl)( version| v)? ?v?2 0",
    "BSD-2-Clause": r"(simplified bsd|(2|two) clause bsd|bsd (2|two) clause)",
    "BSD-3-Clause": r"((new|modified|revised|(3|three) clause) bsd|bsd (3|three) clause)",
    "MIT": r"(mit|expat)( license)?",
    "ISC": r"isc( license)?",
    "Unlicense": r"unlicense",
    "CC0-1.0": r"(creative commons zero|cc0)( 1 0)?",
}
NAMES = {
    **{f"{key}-or-later": gnu_name(*gnu) + LATER for key, gnu in GNU.items()},
    **{key: rf"{gnu_name(*gnu)}(?!{LATER})" for key, gnu in GNU.items()},
    **OTHER_NAMES,
    **{f"CC-{key}-{version}": commons_name(*terms, version.replace(".", " "))
       for version in COMMONS_VERSIONS for key, terms in COMMONS.items()},
}
#: Any of them, whatever its version.
ANY_NAME = "|".join([
    gnu_name("((affero|lesser|library) )?general public license|[al]?gpl", r"\d( \d)?") + f"({LATER})?",
    *OTHER_NAMES.values(),
    commons_name(r"by( (nc|sa|nd))*", r"attribution( \w+){0,5}?", r"\d \d")])
GRANTED = (r"(?<!\b(not|not be|never|no longer) )"
           r"\b((licen[cs]ed|released|distributed|published|available|provided|redistribute it|modify it"
           r"|dedicated( to the public domain)?) under|subject to) (the )?(terms (and conditions )?of )?(the )?(a )?")
#: Written in place of "License:" and of a heading "License".
TAG = "license tag "
#: Licences named between the grant and another one, as in "under the MIT or Apache License 2.0".
OTHERS = rf"(({ANY_NAME})( \w+){{0,3}}? (and|or) (the )?){{0,5}}"

#: Sentences of the common licence texts, by the words that tell them apart.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice .*shall be included in all copies",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose",
    "as-is": r"the software is provided as is",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd-source": r"redistributions of source code must retain the above copyright",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright",
    "bsd-name": r"neither the name of .* may be used to endorse or promote products",
    "bsd-as-is": r"this software is provided by the .*as is",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "unlicense-domain": r"this is free and unencumbered software released into the public domain",
    "gpl-later": r"either version \d( \d)?( of the license)? or at your option any later version",
    "no-warranty": r"without even the implied warranty of merchantability",
    "all-rights-reserved": r"\ball rights reserved$",
}

#: Licence and the sentences it is made of; earlier rules win.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-domain"]),
    *((name, [f"named-{name}", "apache-comply"]) for name in ["Apache-2.0"]),
    *((f"{name}-or-later", [f"named-{name}", "gpl-later"])
      for name in GNU),
    *((name, [f"named-{name}"]) for name in NAMES),
    ("Proprietary", ["all-rights-reserved"]),
]
#: A sentence without any of these words is no licence sentence.
HINT = r"(?i)licen[cs]|copyright|permission|redistribut|warrant|as is|rights reserved|unencumbered|spdx|under "


def sentences(text: Column) -> Column:
    """The sentences that may be about licences, in common form."""
    text = F.regexp_replace(text, r"(?i)\blicen[cs]e[\"']?[ \t]*[:=]\s*|(?im)^[#=*\s]*licen[cs]e[*\s]*\n[-=\s]*", f" {TAG}")
    # "... by the Free Software Foundation; either version 2 ..." and "v. 2.0" are not cut, and an
    # SPDX tag stays with its value.
    cut = F.split(text, r"(?<=[.!?:])(?<!(?i:license-identifier)\s?:)(?<!\b[vV]\.)\s+"
                        r"|(?<=;)\s+(?!\W*(either|version)\b)|\n\s*\n")
    later = lambda s: F.regexp_replace(s, r"(\d)\+", "$1 or later")
    plain = lambda s: F.trim(F.regexp_replace(F.lower(later(s)), r"[^\p{L}\p{N}]+", " "))
    return F.transform(F.filter(cut, lambda s: s.rlike(HINT)), plain)


def identifiers(sentence: Column) -> Column:
    """The licences that a sentence names, then the known licence sentences it holds."""
    start = rf"({GRANTED}|spdx license identifier |\b{TAG}(the )?)"
    named = F.array(*[F.when(sentence.rlike(rf"{start}{OTHERS}({pattern})\b"), f"named-{name}")
                      for name, pattern in NAMES.items()])
    known = F.array(*[F.when(sentence.rlike(pattern), name) for name, pattern in SENTENCES.items()])
    return F.array_compact(F.when(sentence.rlike(start), F.concat(named, known)).otherwise(known))


def matched(identifiers: Column) -> Column:
    """The licences of a sequence of identifiers."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(ids)} ").alias("ids"))
                      for name, ids in RULES])
    # Every identifier stands between two blanks, so whole ones are compared.
    rest = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))
    start = F.struct(rest.alias("rest"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(
        rules, start,
        lambda acc, rule: F.when(
            F.contains(acc["rest"], rule["ids"]),
            F.struct(F.replace(acc["rest"], rule["ids"], F.lit(" / ")).alias("rest"),
                     F.array_union(acc["found"], F.array(rule["name"])).alias("found")))
        .otherwise(acc),
        lambda acc: acc["found"])


def find_licenses(docs: DataFrame) -> DataFrame:
    known = F.flatten(F.transform(sentences(F.col("text")), identifiers))
    # The cheap test on the whole text comes first: most texts mention no licence.
    return (docs.where(F.col("text").rlike(HINT)).select("doc_id", known.alias("sentences"))
            .where(F.size("sentences") > 0)
            .select("doc_id", matched(F.col("sentences")).alias("licences"), "sentences"))


def run_license_scan(spark, source_dir: str) -> DataFrame:
    """Documents that name or quote a licence."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
