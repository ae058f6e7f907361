"""Detection rules for licenses and rights notices. Labels are lowercase SPDX identifiers where available.

Patterns match whole words in normalized text, where "Apache License, Version 2.0" becomes
"apache license version 2 0". A rule's keyword is a word that appears in every match of its pattern.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. Without a ``label``, it emits no findings and only suppresses weaker overlapping matches."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


def _build_rule_tier(
    priority: int, confidence: float, *signatures: tuple[str | None, str, str]
) -> list[LicenseRule]:
    return [LicenseRule(*signature, priority, confidence) for signature in signatures]


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_PUBLIC = f"public {_LICENSE}"
_BY_FSF = "(?:as published by the free software foundation (?:either )?)?"
_OR_LATER = (
    f"(?: 0)?(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later(?: version)?"
)
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_GRANTED = "(?:licen[cs]ed|released|distributed|published|provided|available) under (?:the terms of )?(?:the |an? )?"
_SPDX = "spdx license identifier"

PHRASES = _build_rule_tier(
    0,
    0.5,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# False positives: phrases that only resemble a license declaration.
_FALSE_POSITIVE_RULES = _build_rule_tier(
    6,
    0.0,
    (None, "domain", "(?:not|never|no longer) (?:yet )?(?:in the )?public domain"),
    (None, "domain", "public domain names?"),
    (None, "gpl", f"(?:not|never|no longer) {_GRANTED}(?:gnu )?gpl"),
    (None, "general", f"(?:not|never|no longer) {_GRANTED}(?:gnu )?general {_PUBLIC}"),
    (None, "mit", f"(?:not|never|no longer) {_GRANTED}mit"),
    (None, "apache", f"(?:not|never|no longer) {_GRANTED}apache"),
    (None, "commons", f"(?:not|never|no longer) {_GRANTED}creative commons"),
    (None, "gpl", "gpl (?:in)?compatible|(?:in)?compatible with the (?:gnu )?gpl"),
    (None, "artistic", f"(?:takes?|took|taken|taking|some|much) artistic {_LICENSE}"),
)

# SPDX tags and license URLs.
_SPDX_TAG_RULES = _build_rule_tier(
    5,
    1.0,
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] [05]"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc) [1-4] [05]",
    ),
    (
        "cc-by-nc-sa",
        "creativecommons",
        "creativecommons org licenses by nc sa [1-4] [05]",
    ),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
)

# Excerpts unique to the text of a single license.
_LICENSE_TEXT_RULES = _build_rule_tier(
    4,
    0.95,
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server software",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "artistic-1.0",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms(?: with or without modification)?",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "hpnd",
        "publicity",
        "not be used in advertising or publicity pertaining to distribution",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# Names that identify a specific license.
_LICENSE_NAME_RULES = _build_rule_tier(
    3,
    0.9,
    ("0bsd", "bsd", "(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    (
        "afl-3.0",
        "academic",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-1.0", "affero", f"affero general {_PUBLIC} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero general {_PUBLIC} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero general {_PUBLIC} {_BY_FSF}{_VERSION_PREFIX}3{_OR_LATER}",
    ),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? licen[cs]ed?|{_GRANTED}apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd {_LICENSE}",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd {_LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:4|four) clause bsd|bsd (?:4|four) clause|(?:original|old) bsd {_LICENSE}",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {_LICENSE}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by", "commons", _CC),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by", "reconocimiento", "creative commons reconocimiento"),
    ("cc-by", "atribución", "creative commons atribución"),
    ("cc-by", "paternité", "creative commons paternité"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d utilisation commerciale"),
    ("cc-by-nc", "kommerziell", "creative commons namensnennung nicht kommerziell"),
    (
        "cc-by-nc",
        "nocomercial",
        "creative commons (?:reconocimiento|atribución) nocomercial",
    ),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc", "cc by (?:nc sa|sa nc)"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    (
        "cc-by-sa",
        "compartirigual",
        "creative commons (?:reconocimiento|atribución) compartirigual",
    ),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "weitergabe",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc0-1.0",
        "cc0",
        "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0-1.0", "zero", "(?:creative commons|cc) zero"),
    (
        "cddl-1.0",
        "distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common {_PUBLIC}"),
    ("cpol-1.02", "project", f"code project open {_LICENSE}"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("efl-2.0", "eiffel", f"eiffel forum {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse {_PUBLIC} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse {_PUBLIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("erlpl-1.1", "erlang", f"erlang {_PUBLIC}"),
    (
        "etalab-2.0",
        "ouverte",
        f"licence ouverte (?:open licence )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    (
        "gfdl-1.1",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general", f"general {_PUBLIC} {_BY_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    (
        "gpl-2.0",
        "general",
        f"general {_PUBLIC} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-2.0-or-later",
        "general",
        f"general {_PUBLIC} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}2{_OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}2{_OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2{_OR_LATER}"),
    (
        "gpl-3.0",
        "general",
        f"general {_PUBLIC} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-3.0-or-later",
        "general",
        f"general {_PUBLIC} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}3{_OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}3{_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3{_OR_LATER}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm {_PUBLIC}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    (
        "lgpl-2.0",
        "library",
        f"library general {_PUBLIC} {_BY_FSF}{_VERSION_PREFIX}2(?:{_OR_LATER}| 0)?",
    ),
    (
        "lgpl-2.0",
        "lesser",
        f"lesser general {_PUBLIC} {_BY_FSF}{_VERSION_PREFIX}2(?:{_OR_LATER}| 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser general {_PUBLIC} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}2 1",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser general {_PUBLIC} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}2 1{_OR_LATER}",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser general {_PUBLIC} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser general {_PUBLIC} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}3{_OR_LATER}",
    ),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("lppl", "latex", f"latex project {_PUBLIC}"),
    ("mit", "mit", f"mit (?:x11 |expat |open source )?licen[cs]ed?|{_LICENSE} mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("mpl-1.0", "mozilla", f"mozilla {_PUBLIC} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla {_PUBLIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
    ("ms-pl", "microsoft", f"microsoft {_PUBLIC}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC}"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl-canada-2.0", "canada", f"open government {_LICENSE} (?:– )?canada"),
    (
        "ogl-uk-3.0",
        "government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("oldap", "openldap", f"openldap {_PUBLIC}"),
    ("openrail", "openrail", f"openrail (?:m |s )?{_LICENSE}|creativeml openrail"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("osl-3.0", "open", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("polyform-noncommercial-1.0.0", "polyform", f"polyform {_NC}"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("qpl-1.0", "q", f"q {_PUBLIC}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("spl-1.0", "sun", f"sun {_PUBLIC}"),
    ("sspl-1.0", "server", f"server side {_PUBLIC}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC}"),
)

# License family names with no version or variant.
_LICENSE_FAMILY_RULES = _build_rule_tier(
    2,
    0.7,
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"affero (?:gpl|general {_PUBLIC})"),
    ("agpl", "agpl", "agpl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|the) artistic {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("bsd", "bsd", f"bsd (?:style |like )?licen[cs]ed?|{_GRANTED}bsd"),
    (
        "cc",
        "commons",
        f"creative commons (?:public )?{_LICENSE}|(?:licence|licencia) creative commons",
    ),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("epl", "eclipse", f"eclipse {_PUBLIC}"),
    ("eupl", "european", f"european union {_PUBLIC}"),
    ("gfdl", "documentation", f"free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "general", f"general {_PUBLIC}"),
    ("gpl", "gpl", f"gnu gpl|gpl licen[cs]ed?|{_GRANTED}gpl"),
    ("gpl", "générale", "licence publique générale"),
    ("gpl", "pública", "licencia pública general"),
    ("lgpl", "general", f"(?:lesser|library) (?:gnu )?general {_PUBLIC}"),
    ("lgpl", "lgpl", "lgpl"),
    ("mit", "mit", f"mit (?:style|like) {_LICENSE}|{_GRANTED}mit"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("osl", "open", f"open software {_LICENSE}"),
)

# Rights notices that do not name a license.
_NOTICE_RULES = _build_rule_tier(
    1,
    0.6,
    (
        "confidential",
        "confidential",
        "proprietary (?:and )?confidential|confidential (?:and )?proprietary",
    ),
    ("confidential", "internal", "for internal use only"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
    (
        "no-derivatives",
        "derivative",
        "no derivative works (?:are )?(?:allowed|permitted)",
    ),
    ("no-redistribution", "reproduced", "no part of this [a-z]+ may be reproduced"),
    ("no-redistribution", "reproduced", "may not be (?:copied or )?reproduced"),
    (
        "no-redistribution",
        "redistributed",
        "may not be (?:published broadcast rewritten or )?redistributed",
    ),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) (?:[a-z]+ ){0,8}prohibited",
    ),
    (
        "no-training",
        "mining",
        "text and data mining (?:[a-z]+ ){0,6}(?:reserved|prohibited)",
    ),
    (
        "no-training",
        "train",
        "(?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine learning)",
    ),
    ("no-training", "noai", "noai"),
    ("non-commercial", "only", f"{_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?(?:prohibited|forbidden)",
    ),
    (
        "non-commercial",
        "only",
        "for (?:personal|educational|research|academic) (?:use|purposes) only",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "(?:work|file|code|text|book|image|software) is in the public domain",
    ),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:en el|de) dominio público"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("reserved", "reserved", "all rights (?:are )?reserved"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
)

RULES = [
    *_FALSE_POSITIVE_RULES,
    *_SPDX_TAG_RULES,
    *_LICENSE_TEXT_RULES,
    *_LICENSE_NAME_RULES,
    *_LICENSE_FAMILY_RULES,
    *_NOTICE_RULES,
]
