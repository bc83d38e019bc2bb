"""Licenses named or quoted in texts, found by an ordered list of signature rules.

A rule is a regular expression on the words of a text, with a label and a
level of certainty.  ``FAMILIES`` lists the licenses by hand, with the names and
versions that they go by; each name gives one rule per version and one for the
bare name, several hundred in all.

1. *Prefilter*: the first two words of a name are its keyword.  One expression
   tells whether a text has any keyword at all; most have none and are done.
2. At each keyword the rules of its family are tried in order and the first one
   that fits gives the detection, an interval of words.
3. Of two detections of which one lies inside the other, the less certain one
   goes, or the inner one if both are equally certain.  A detection has at most
   ``REACH`` words, so only that many neighbours are compared.

All of it is one projection of built-in expressions: no user function runs and
nothing is shuffled.
"""

from __future__ import annotations

import re
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvigil.llm.quality_rules import _let

#: Words that a rule can look at, its keyword included.
REACH = 40
#: Certainty of a detection by level: one license for sure, a license of that name, a hint.
CERTAINTY = (1.0, 0.8, 0.4)


class Family(NamedTuple):
    """A license with its names, as lower-case words, and its versions.

    With ``later``, versions may be followed by "or later" and get labels of their own.
    """

    label: str
    names: tuple[str, ...]
    versions: tuple[str, ...] = ()
    later: bool = False
    level: int = 1


FAMILIES = (
    # Texts and notices that only one license has.
    Family("mit", ("permission is hereby granted free of charge to any person obtaining a copy",), level=0),
    Family("isc", ("permission to use copy modify and or distribute this software for any purpose",
                   "permission to use copy modify and distribute this software for any purpose"), level=0),
    Family("bsd", ("redistribution and use in source and binary forms",), level=0),
    Family("unlicense", ("this is free and unencumbered software released into the public domain",), level=0),
    Family("zlib", ("this software is provided as is without any express or implied warranty",), level=0),
    Family("wtfpl", ("do what the fuck you want to public license",), level=0),
    Family("bsl-1.0", ("boost software license",), level=0),
    # Copyleft.
    Family("agpl", ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"),
           ("1.0", "3.0"), later=True),
    Family("lgpl", ("gnu lesser general public license", "gnu library general public license",
                    "lesser general public license", "gnu lgpl", "lgpl"), ("2.0", "2.1", "3.0"), later=True),
    Family("gpl", ("gnu general public license", "gnu public license", "gnu gpl", "gpl"),
           ("1.0", "2.0", "3.0"), later=True),
    Family("gfdl", ("gnu free documentation license", "gnu fdl", "gfdl"), ("1.1", "1.2", "1.3"), later=True),
    Family("mpl", ("mozilla public license", "mpl"), ("1.0", "1.1", "2.0")),
    Family("epl", ("eclipse public license", "epl"), ("1.0", "2.0")),
    Family("cddl", ("common development and distribution license", "cddl"), ("1.0", "1.1")),
    Family("cpl", ("common public license",), ("0.5", "1.0")),
    Family("cpal", ("common public attribution license", "cpal"), ("1.0",)),
    Family("eupl", ("european union public licence", "eupl"), ("1.0", "1.1", "1.2")),
    Family("osl", ("open software license",), ("1.0", "1.1", "2.0", "2.1", "3.0")),
    Family("cecill", ("cecill",), ("1.0", "1.1", "2.0", "2.1")),
    Family("apsl", ("apple public source license", "apsl"), ("1.0", "1.1", "1.2", "2.0")),
    Family("ipl", ("ibm public license",), ("1.0",)),
    Family("npl", ("netscape public license",), ("1.0", "1.1")),
    Family("rpl", ("reciprocal public license",), ("1.1", "1.5")),
    Family("sspl", ("server side public license", "sspl"), ("1.0",)),
    Family("qpl", ("q public license",), ("1.0",)),
    # Permissive.
    Family("apache", ("apache license", "apache software license", "apache"), ("1.0", "1.1", "2.0")),
    Family("mit", ("mit license", "mit expat license", "expat license", "spdx license identifier mit")),
    Family("bsd-0-clause", ("bsd zero clause license", "0bsd", "zero clause bsd")),
    Family("bsd-2-clause", ("bsd 2 clause", "2 clause bsd", "simplified bsd license", "freebsd license")),
    Family("bsd-3-clause", ("bsd 3 clause", "3 clause bsd", "new bsd license", "modified bsd license")),
    Family("bsd-4-clause", ("bsd 4 clause", "4 clause bsd", "original bsd license")),
    Family("bsd", ("bsd license", "bsd style license")),
    Family("isc", ("isc license",)),
    Family("zlib", ("zlib license", "zlib libpng license")),
    Family("artistic", ("artistic license", "perl artistic license"), ("1.0", "2.0")),
    Family("afl", ("academic free license",), ("1.1", "1.2", "2.0", "2.1", "3.0")),
    Family("ecl", ("educational community license",), ("1.0", "2.0")),
    Family("lppl", ("latex project public license", "lppl"), ("1.0", "1.1", "1.2", "1.3")),
    Family("php", ("php license",), ("3.0",)),
    Family("python", ("python software foundation license", "psf license"), ("2.0",)),
    Family("zpl", ("zope public license",), ("1.1", "2.0", "2.1")),
    Family("ms-pl", ("microsoft public license",)),
    Family("ms-rl", ("microsoft reciprocal license",)),
    Family("ncsa", ("ncsa open source license", "university of illinois ncsa")),
    Family("postgresql", ("postgresql license",)),
    Family("openssl", ("openssl license",)),
    Family("w3c", ("w3c software notice and license", "w3c license")),
    Family("x11", ("x11 license",)),
    Family("unlicense", ("the unlicense", "spdx license identifier unlicense")),
    Family("upl", ("universal permissive license",), ("1.0",)),
    Family("mulan", ("mulan psl", "mulan permissive software license"), ("1.0", "2.0")),
    Family("blueoak", ("blue oak model license",), ("1.0",)),
    # Fonts and data.
    Family("ofl", ("sil open font license", "open font license"), ("1.0", "1.1")),
    Family("odbl", ("open database license", "odbl"), ("1.0",)),
    Family("odc-by", ("open data commons attribution license",), ("1.0",)),
    Family("pddl", ("public domain dedication and license", "pddl"), ("1.0",)),
    Family("ogl", ("open government licence",), ("1.0", "2.0", "3.0")),
    Family("cdla-permissive", ("community data license agreement permissive",), ("1.0", "2.0")),
    Family("cdla-sharing", ("community data license agreement sharing",), ("1.0",)),
    Family("cc0", ("cc0", "creative commons zero"), ("1.0",)),
    # Source available.
    Family("busl", ("business source license",), ("1.0", "1.1")),
    Family("elastic", ("elastic license",), ("1.0", "2.0")),
    Family("public-domain", ("released into the public domain", "dedicated to the public domain"), level=2),
)
#: Elements of a Creative Commons license: code and words.
CC_ELEMENTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?",
               "sa": "share ?alike"}
CC_LICENSES = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
FAMILIES += tuple(
    Family(f"cc-{code.replace(' ', '-')}",
           (f"cc {code}", f"creative commons {' '.join(CC_ELEMENTS[x] for x in code.split())}"), CC_VERSIONS)
    for code in CC_LICENSES)

#: Phrases that always count, whatever the rules make of them.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
                "mit license": "mit"}

_END = "(?= |$)"
_LATER = "(?: or(?: at your option)?(?: any)? later(?: version)?| of the license or at your option any later version)"


class Rule(NamedTuple):
    label: str
    pattern: str
    level: int


def _spelled(name: str) -> str:
    """Both spellings of the noun."""
    return re.sub("licen[cs]e", "licen[cs]e", name)


def _version(number: str) -> str:
    """A version after a name: "2.0" is also written 2, v2 or version 2."""
    major, minor = number.split(".")
    tail = "(?: 0)?(?! [0-9])" if minor == "0" else f" {minor}"
    return (f"(?:(?: as published by the free software foundation)?(?: either)?(?: version| ver| v)? |(?=v[0-9]))"
            f"v?{major}{tail}")


def family_rules(family: Family) -> list[Rule]:
    """The rules of a license, the most telling ones first."""
    name = f"^(?:{'|'.join(map(_spelled, family.names))})"
    rules = []
    for version in family.versions:
        label, pattern = f"{family.label}-{version}", name + "(?: licen[cs]e)?" + _version(version)
        if family.later:
            rules.append(Rule(f"{label}-or-later", pattern + _LATER + _END, 0))
        rules.append(Rule(label, pattern + _END, 0))
    return [*rules, Rule(family.label, name + _END, family.level)]


def keyword(name: str) -> str:
    """The first two words of a name, or its only one, which a version may follow at once."""
    words = _spelled(name).split(" ")
    return f"{' '.join(words[:2])}{'(?:v[0-9]+)?' if len(words) == 1 else ''}{_END}"


def _keywords(families: tuple[Family, ...]) -> str:
    """One expression for all keywords, parted by first letter so that most words fail at once."""
    known = sorted({keyword(name) for family in families for name in family.names})
    return "|".join(f"{letter}(?:{'|'.join(word[1:] for word in of_letter)})"
                    for letter, of_letter in groupby(known, key=lambda word: word[0]))


def _detections(words: Column, families: tuple[Family, ...]) -> Column:
    """Start, end, rule number and base label at each keyword, in order."""
    rules = [family_rules(family) for family in families]
    flat = [rule for of_family in rules for rule in of_family]
    patterns = F.array(*[F.lit(rule.pattern) for rule in flat])
    levels = F.array(*[F.lit(rule.level) for rule in flat])

    def first_fit(view: Column) -> Column:
        number, tried = 0, []
        for family, of_family in zip(families, rules, strict=True):
            fits = [F.when(view.rlike(rule.pattern), F.lit(number + i)) for i, rule in enumerate(of_family)]
            tried.append(F.when(view.rlike(f"^(?:{_keywords((family,))})"), F.coalesce(*fits)))
            number += len(of_family)
        return F.coalesce(*tried)

    def base(view: Column) -> Column:
        return F.coalesce(*[F.when(view.rlike(f"^{phrase}{_END}"), F.lit(label))
                            for phrase, label in BASE_PHRASES.items()])

    at_keyword = f"^(?:{_keywords(families)})"
    starts = F.filter(F.transform(words, lambda w, i: F.when(
        F.concat_ws(" ", w, F.get(words, i + 1)).rlike(at_keyword), i)), lambda i: i.isNotNull())
    views = F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice(words, i + 1, F.lit(REACH)), " ").alias("view")))
    named = F.transform(views, lambda v: F.struct(
        v["at"].alias("at"), v["view"].alias("view"), first_fit(v["view"]).alias("rule"),
        base(v["view"]).alias("base")))
    return F.transform(named, lambda d: F.struct(
        d["at"].alias("at"),
        (d["at"] + F.size(F.split(F.regexp_substr(d["view"], F.get(patterns, d["rule"])), " "))).alias("end"),
        d["rule"].alias("rule"), F.get(levels, d["rule"]).alias("level"), d["base"].alias("base")))


def _lasting(found: Column) -> Column:
    """Detections without those that another one stands for."""

    def beats(other: Column, one: Column) -> Column:
        inside = (other["at"] <= one["at"]) & (one["end"] <= other["end"])
        around = (one["at"] <= other["at"]) & (other["end"] <= one["end"])
        return (other["at"] != one["at"]) & (
            (inside & (other["level"] <= one["level"])) | (around & (other["level"] < one["level"])))

    # One detection a word at most, so those within reach are among the nearest.
    return F.filter(found, lambda one, i: ~F.exists(
        F.slice(found, F.greatest(i - REACH, F.lit(0)) + 1, F.lit(2 * REACH + 1)), lambda other: beats(other, one)))


def scan_licenses(docs: DataFrame, text_col: str = "text",
                  families: tuple[Family, ...] = FAMILIES) -> DataFrame:
    """Add the licenses of each text to ``docs``.

    Words are runs of digits, ASCII letters in either case and other characters
    above U+007F.  Added are ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``: how often a phrase of ``BASE_PHRASES`` stands in the text, and
    the first and last place (words from 0, null without any); ``base_labels``
    and ``labels``: sorted arrays of their labels, and of those with the rules'
    own; ``detections``: array of (at, end, label, level); ``score``: certainty
    of the best detection, 0 without any.  Columns of ``docs`` with these names
    are replaced.  A null or empty text has no words and no labels.
    """
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "detections", "score")
    given = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    labels = F.array(*[F.lit(rule.label) for family in families for rule in family_rules(family)])
    certainty = F.array(*map(F.lit, CERTAINTY))
    # Case stays as it is here: Java's (?i) folds A-Z alone.
    plain = F.trim(F.regexp_replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")),
                                    "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", " "))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def scan(plain: Column) -> Column:
        found = _let(F.split(F.translate(plain, upper, upper.lower()), " "), lambda w: _detections(w, families))
        return F.struct(
            F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)
            .cast("long").alias("n_words"),
            F.when(plain.rlike(f"(?i)(?:^| )(?:{_keywords(families)})"), found).alias("found"))

    def report(found: Column) -> Column:
        base = F.filter(found, lambda d: d["base"].isNotNull())
        lasting = _let(F.filter(found, lambda d: d["rule"].isNotNull()), _lasting)
        return _let(F.struct(base.alias("base"), lasting.alias("lasting")), lambda x: F.struct(
            F.size(x["base"]).cast("long").alias("n_base"),
            F.get(x["base"], F.lit(0))["at"].cast("long").alias("first_word"),
            F.get(x["base"], F.size(x["base"]) - 1)["at"].cast("long").alias("last_word"),
            F.sort_array(F.array_distinct(x["base"]["base"])).alias("base_labels"),
            F.transform(x["lasting"], lambda d: F.struct(
                d["at"].cast("long").alias("at"), d["end"].cast("long").alias("end"),
                F.get(labels, d["rule"]).alias("label"), d["level"].alias("level"))).alias("detections")))

    scanned = docs.select(*given, _let(plain, scan).alias("_scan"))
    told = scanned.select(*given, F.col("_scan.n_words").alias("n_words"),
                          _let(F.coalesce("_scan.found", F.array()), report).alias("_told"))
    return told.select(
        *given, "n_words", "_told.n_base", "_told.first_word", "_told.last_word", "_told.base_labels",
        F.sort_array(F.array_union("_told.base_labels", "_told.detections.label")).alias("labels"),
        "_told.detections",
        F.coalesce(F.array_max(F.transform("_told.detections.level", lambda level: F.get(certainty, level))),
                   F.lit(0.0)).alias("score"))
