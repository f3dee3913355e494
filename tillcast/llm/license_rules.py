"""License detection rules based on full names, abbreviations, URLs and distinctive phrases.

Patterns are matched against normalized text (lowercase words joined by single spaces), so "Apache License, Version 2.0"
becomes `apache license version 2 0`. A rule's keyword is a substring of every match of its pattern and acts as a
prefilter: the pattern only runs on texts that contain the keyword.
"""

from __future__ import annotations

from typing import NamedTuple

# Rule priorities, also used as confidence percentages. In order: abbreviation or license family, full name,
# license URL, excerpt of the license text, and machine-readable tag.
HINT, NAME, LINK, TEXT, TAG = 50, 80, 90, 95, 100


class LicenseRule(NamedTuple):
    """A rule that emits `label` unless suppressed. `pinned` rules always emit; a None label only suppresses others."""

    label: str | None
    priority: int
    keyword: str
    pattern: str
    pinned: bool = False


LICENSE = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v |v)?"
SPDX = "spdx license identifier"
GPL = f"(?:gnu )?(?<!lesser )(?<!library )(?<!affero )general public {LICENSE}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}"
AGPL = f"(?:gnu )?affero general public {LICENSE}"
BY_FSF = "(?:as published by the free software foundation (?:either )?)?"
CC = "creative commons attribution"
CC_SITE = "creativecommons org licenses"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"

PINNED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

PERMISSIVE = {
    "mit": [
        (TAG, "spdx", f"{SPDX} mit"),
        (
            TEXT,
            "hereby granted",
            "permission is hereby granted free of charge to any person obtaining a copy of this",
        ),
        (
            TEXT,
            "substantial portions",
            "shall be included in all copies or substantial portions of the software",
        ),
        (LINK, "opensource org", "opensource org licenses? mit"),
        (LINK, "mit license org", "mit license org"),
        (NAME, "mit ", f"(?:the|an) mit (?:style |x11 )?{LICENSE}"),
        (NAME, "mit licen", f"mit {LICENSE}(?:d| copyright)"),
        (NAME, "expat", f"expat {LICENSE}"),
        (HINT, " mit", f"{LICENSE}(?:d under(?: the)?)? mit"),
    ],
    "mit-0": [
        (TAG, "spdx", f"{SPDX} mit 0"),
        (NAME, "no attribution", "mit no attribution"),
    ],
    "apache-2": [
        (TAG, "spdx", f"{SPDX} apache 2 0"),
        (
            TEXT,
            "apache",
            "licensed to the apache software foundation asf under one or more contributor",
        ),
        (
            TEXT,
            "in compliance with",
            "you may not use this file except in compliance with the license you may obtain",
        ),
        (LINK, "apache", "apache org licenses license 2 0"),
        (LINK, "apache", "opensource org licenses? apache 2 0"),
        (
            NAME,
            "apache",
            f"apache (?:software |public )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
        ),
        (NAME, "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
        (
            NAME,
            "apache",
            f"(?:apache lizenz|licence apache|licencia apache) (?:versión )?{VERSION_PREFIX}2(?: 0)?",
        ),
        (
            HINT,
            "apache",
            f"(?:{LICENSE}|under(?: the)?) apache {VERSION_PREFIX}2(?: 0)?",
        ),
    ],
    "apache-1.1": [
        (TAG, "spdx", f"{SPDX} apache 1 1"),
        (NAME, "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    ],
    "apache": [(HINT, "apache", f"apache (?:software )?{LICENSE}")],
    "bsd-2-clause": [
        (TAG, "spdx", f"{SPDX} bsd 2 clause"),
        (LINK, "bsd", "opensource org licenses? bsd 2 clause"),
        (NAME, "bsd", f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?"),
        (NAME, "bsd", f"(?:simplified |free)bsd {LICENSE}"),
    ],
    "bsd-3-clause": [
        (TAG, "spdx", f"{SPDX} bsd 3 clause"),
        (
            TEXT,
            "to endorse",
            "neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote products",
        ),
        (LINK, "bsd", "opensource org licenses? bsd 3 clause"),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
        ),
        (NAME, "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ],
    "bsd-4-clause": [
        (TAG, "spdx", f"{SPDX} bsd 4 clause"),
        (
            TEXT,
            "advertising materials",
            "all advertising materials mentioning features or use of this software",
        ),
        (
            NAME,
            "bsd",
            f"bsd (?:4|four) clause|(?:original|(?:4|four) clause) bsd {LICENSE}",
        ),
    ],
    "0bsd": [
        (TAG, "spdx", f"{SPDX} 0bsd"),
        (NAME, "zero clause", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
    ],
    "bsd": [
        (
            TEXT,
            "binary forms",
            "redistribution and use in source and binary forms with or without modification",
        ),
        (HINT, "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ],
    "isc": [
        (TAG, "spdx", f"{SPDX} isc"),
        (
            TEXT,
            "without fee",
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
        (NAME, "isc licen", f"isc {LICENSE}d?"),
    ],
    "zlib": [
        (TAG, "spdx", f"{SPDX} zlib"),
        (
            TEXT,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ],
    "boost-1": [
        (TAG, "spdx", f"{SPDX} bsl 1 0"),
        (
            TEXT,
            "or organization",
            "to any person or organization obtaining a copy of the software and accompanying",
        ),
        (LINK, "boost org", "boost org license 1 0"),
        (NAME, "boost software", f"boost software {LICENSE}"),
    ],
    "python-2": [
        (TAG, "spdx", f"{SPDX} (?:python|psf) 2 0"),
        (TEXT, "psf hereby", "psf hereby grants licensee a nonexclusive royalty free"),
        (NAME, "python software", f"python software foundation {LICENSE}"),
    ],
    "postgresql": [
        (TAG, "spdx", f"{SPDX} postgresql"),
        (NAME, "postgresql", f"postgresql {LICENSE}"),
    ],
    "openssl": [
        (
            TEXT,
            "openssl",
            "this product includes software developed by the openssl project",
        ),
        (NAME, "openssl", f"openssl {LICENSE}"),
    ],
    "php": [
        (LINK, "php net", "php net license"),
        (NAME, "php licen", f"the php {LICENSE}"),
    ],
    "artistic-2": [
        (TAG, "spdx", f"{SPDX} artistic 2 0"),
        (NAME, "artistic", f"artistic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ],
    "artistic": [
        (
            TEXT,
            "perl",
            "under the same terms as (?:the )?perl (?:5 programming language system )?itself",
        ),
        (
            HINT,
            "artistic",
            f"(?:under the|perl|clarified) artistic {LICENSE}(?! {VERSION_PREFIX}2)",
        ),
    ],
    "afl": [
        (TAG, "spdx", f"{SPDX} afl [123] [012]"),
        (NAME, "academic free", f"academic free {LICENSE}"),
    ],
    "ncsa": [
        (TAG, "spdx", f"{SPDX} ncsa"),
        (NAME, "ncsa", f"ncsa open source {LICENSE}"),
    ],
    "upl-1": [
        (TAG, "spdx", f"{SPDX} upl 1 0"),
        (NAME, "universal permissive", f"universal permissive {LICENSE}"),
    ],
    "ms-pl": [
        (TAG, "spdx", f"{SPDX} ms pl"),
        (NAME, "microsoft p", f"microsoft (?:public|permissive) {LICENSE}"),
    ],
    "unicode": [
        (LINK, "unicode org", "unicode org (?:license|copyright|terms of use)"),
        (NAME, "unicode", f"unicode (?:inc )?{LICENSE}"),
    ],
    "ecl-2": [(NAME, "educational community", f"educational community {LICENSE}")],
    "w3c": [
        (
            NAME,
            "w3c software",
            f"w3c software (?:and document )?(?:notice and )?{LICENSE}",
        )
    ],
    "zope": [(NAME, "zope", f"zope public {LICENSE}")],
    "ruby": [(NAME, "ruby", f"ruby (?:s )?{LICENSE}|same terms as ruby")],
    "blue-oak": [(NAME, "blue oak", f"blue oak model {LICENSE}")],
    "mulan": [(NAME, "mulan", f"mulan ?psl|mulan permissive software {LICENSE}")],
    "fsf-permissive": [
        (
            TEXT,
            "without royalty",
            "are permitted in any medium without royalty provided the copyright",
        )
    ],
}

COPYLEFT = {
    "gpl-3": [
        (TAG, "spdx", f"{SPDX} gpl 3 0"),
        (
            TEXT,
            "copyleft",
            "the gnu general public license is a free copyleft license for software",
        ),
        (LINK, "gpl", "(?:gnu|opensource) org licenses? gpl 3 0"),
        (NAME, "general public", f"{GPL} (?:gpl )?{BY_FSF}{VERSION_PREFIX}3(?: 0)?"),
        (NAME, "general public", f"version 3 of the {GPL}"),
        (NAME, "gpl", f"(?:gnu )?gpl ?{VERSION_PREFIX}3(?: 0)?"),
    ],
    "gpl-2": [
        (TAG, "spdx", f"{SPDX} gpl 2 0"),
        (LINK, "gpl", "(?:gnu|opensource) org licenses? (?:old licenses )?gpl 2 0"),
        (NAME, "general public", f"{GPL} (?:gpl )?{BY_FSF}{VERSION_PREFIX}2(?: 0)?"),
        (NAME, "general public", f"version 2 of the {GPL}"),
        (NAME, "gpl", f"(?:gnu )?gpl ?{VERSION_PREFIX}2(?: 0)?"),
    ],
    "gpl-1": [
        (TAG, "spdx", f"{SPDX} gpl 1 0"),
        (NAME, "general public", f"{GPL} {BY_FSF}version 1"),
    ],
    "gpl": [
        (LINK, "gpl", "gnu org (?:licenses|copyleft) gpl"),
        (HINT, "general public", GPL),
        (HINT, "gpl", f"gnu gpl|gpl {LICENSE}d?|(?<=under the )gpl"),
        (HINT, "publique générale", "licence publique générale gnu"),
        (HINT, "pública general", "licencia pública general (?:de )?gnu"),
    ],
    "lgpl-3": [
        (TAG, "spdx", f"{SPDX} lgpl 3 0"),
        (LINK, "lgpl", "(?:gnu|opensource) org licenses? lgpl 3 0"),
        (NAME, "general public", f"{LGPL} (?:lgpl )?{BY_FSF}{VERSION_PREFIX}3(?: 0)?"),
        (NAME, "lgpl", f"lgpl ?{VERSION_PREFIX}3(?: 0)?"),
    ],
    "lgpl-2.1": [
        (TAG, "spdx", f"{SPDX} lgpl 2 1"),
        (LINK, "lgpl", "(?:gnu|opensource) org licenses? (?:old licenses )?lgpl 2 1"),
        (NAME, "general public", f"{LGPL} (?:lgpl )?{BY_FSF}{VERSION_PREFIX}2 1"),
        (NAME, "lgpl", f"lgpl ?{VERSION_PREFIX}2 1"),
    ],
    "lgpl-2": [
        (TAG, "spdx", f"{SPDX} lgpl 2 0"),
        (NAME, "general public", f"{LGPL} (?:lgpl )?{BY_FSF}{VERSION_PREFIX}2(?: 0)?"),
        (NAME, "lgpl", f"lgpl ?{VERSION_PREFIX}2(?: 0)?"),
    ],
    "lgpl": [
        (HINT, "general public", LGPL),
        (HINT, "lgpl", "lgpl"),
    ],
    "agpl-3": [
        (TAG, "spdx", f"{SPDX} agpl 3 0"),
        (
            TEXT,
            "network server",
            "to ensure cooperation with the community in the case of network server software",
        ),
        (LINK, "agpl", "(?:gnu|opensource) org licenses? agpl(?: 3 0)?"),
        (NAME, "affero", f"{AGPL} (?:agpl )?{BY_FSF}{VERSION_PREFIX}3(?: 0)?"),
        (NAME, "gpl", f"(?:agpl|affero gpl) ?{VERSION_PREFIX}3(?: 0)?"),
    ],
    "agpl": [
        (HINT, "affero", AGPL),
        (HINT, "agpl", "agpl"),
    ],
    "gfdl": [
        (TAG, "spdx", f"{SPDX} gfdl 1 [123]"),
        (
            TEXT,
            "invariant sections",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        (LINK, "fdl", "gnu org (?:licenses|copyleft) fdl"),
        (NAME, "free documentation", f"gnu free documentation {LICENSE}"),
        (NAME, "freie dokumentation", "gnu lizenz für freie dokumentation"),
        (HINT, "gfdl", "gfdl"),
    ],
    "mpl-2": [
        (TAG, "spdx", f"{SPDX} mpl 2 0"),
        (TEXT, "the mpl", "if a copy of the mpl was not distributed with this file"),
        (LINK, "mozilla", "mozilla org (?:en us )?mpl 2 0"),
        (NAME, "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
        (HINT, "mpl", f"mpl ?{VERSION_PREFIX}2(?: 0)?"),
    ],
    "mpl-1.1": [
        (TAG, "spdx", f"{SPDX} mpl 1 1"),
        (NAME, "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}1 1"),
        (HINT, "mpl", f"mpl ?{VERSION_PREFIX}1 1"),
    ],
    "mpl": [(HINT, "mozilla", f"mozilla public {LICENSE}")],
    "epl-2": [
        (TAG, "spdx", f"{SPDX} epl 2 0"),
        (LINK, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
        (NAME, "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ],
    "epl-1": [
        (TAG, "spdx", f"{SPDX} epl 1 0"),
        (LINK, "eclipse", "eclipse org legal epl v10"),
        (NAME, "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}1(?: 0)?"),
    ],
    "epl": [(HINT, "eclipse", f"eclipse public {LICENSE}")],
    "cddl": [
        (TAG, "spdx", f"{SPDX} cddl 1 [01]"),
        (
            NAME,
            "and distribution licen",
            f"common development and distribution {LICENSE}",
        ),
        (HINT, "cddl", f"cddl (?:header|{LICENSE}|1 [01])"),
    ],
    "eupl": [
        (TAG, "spdx", f"{SPDX} eupl 1 [012]"),
        (NAME, "union public", f"european union public {LICENSE}"),
        (HINT, "eupl", f"under the eupl|eupl {VERSION_PREFIX}1 [012]"),
    ],
    "osl": [
        (TAG, "spdx", f"{SPDX} osl [123] [01]"),
        (NAME, "open software", f"open software {LICENSE}"),
    ],
    "cecill": [
        (LINK, "cecill", "cecill info"),
        (NAME, "cecill", f"cecill (?:[bc] )?{LICENSE}|{LICENSE} cecill"),
    ],
    "lppl": [
        (LINK, "lppl", "latex project org lppl"),
        (NAME, "latex project", f"latex project public {LICENSE}"),
    ],
    "ofl": [
        (TAG, "spdx", f"{SPDX} ofl 1 [01]"),
        (LINK, "sil org", "scripts sil org ofl"),
        (NAME, "open font", f"open font {LICENSE}"),
    ],
    "cpl-1": [(NAME, "common public", f"common public {LICENSE}")],
    "cpal-1": [(NAME, "common public", f"common public attribution {LICENSE}")],
    "apsl": [(NAME, "apple public", f"apple public source {LICENSE}")],
    "ms-rl": [(NAME, "microsoft reciprocal", f"microsoft reciprocal {LICENSE}")],
    "qpl-1": [(NAME, "q public", f"q public {LICENSE}")],
    "sleepycat": [(NAME, "sleepycat", f"sleepycat (?:public )?{LICENSE}")],
}

CONTENT_AND_DATA = {
    "cc-by-nc-nd": [
        (LINK, "creativecommons", f"{CC_SITE} by nc nd"),
        (NAME, "creative commons", f"{CC} {NC} {ND}"),
        (NAME, "attribution non", f"attribution {NC} {ND}"),
        (NAME, "by nc nd", "(?:cc|creative commons) by nc nd"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
        ),
        (
            NAME,
            "utilisation commerciale",
            f"(?:{CC} )?pas d utilisation commerciale pas de modification",
        ),
    ],
    "cc-by-nc-sa": [
        (LINK, "creativecommons", f"{CC_SITE} by nc sa"),
        (NAME, "creative commons", f"{CC} {NC} {SA}"),
        (NAME, "attribution non", f"attribution {NC} {SA}"),
        (NAME, "by nc sa", "(?:cc|creative commons) by nc sa"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen",
        ),
        (
            NAME,
            "comercial",
            "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial compartir ?igual",
        ),
    ],
    "cc-by-nc": [
        (LINK, "creativecommons", f"{CC_SITE} by nc"),
        (NAME, "creative commons", f"{CC} {NC}|creative commons by nc"),
        (NAME, "attribution non", f"attribution {NC} [1-4] [05]"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung nicht ?kommerziell",
        ),
        (NAME, "utilisation commerciale", f"{CC} pas d utilisation commerciale"),
        (
            NAME,
            "comercial",
            "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial",
        ),
    ],
    "cc-by-nd": [
        (LINK, "creativecommons", f"{CC_SITE} by nd"),
        (NAME, "attribution no", f"(?:creative commons )?attribution {ND}"),
        (NAME, "by nd", "(?:cc|creative commons) by nd"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
        ),
    ],
    "cc-by-sa": [
        (LINK, "creativecommons", f"{CC_SITE} by sa"),
        (NAME, "attribution share", f"(?:creative commons )?attribution {SA}"),
        (NAME, "by sa", "(?:cc|creative commons) by sa"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
        ),
        (
            NAME,
            "attribution partage",
            "(?:creative commons )?attribution partage dans les mêmes conditions",
        ),
        (
            NAME,
            "compartir",
            "(?:creative commons )?(?:atribución|reconocimiento) compartir ?igual",
        ),
    ],
    "cc-by": [
        (LINK, "creativecommons", f"{CC_SITE} by"),
        (
            NAME,
            "creative commons",
            "creative commons (?:attribution|namensnennung|atribución|reconocimiento)",
        ),
        (NAME, "cc by", f"cc by (?:[1-4] [05]|{LICENSE})"),
        (
            NAME,
            "attribution",
            "attribution (?:4 0 international|3 0 unported|2 [05] generic)",
        ),
    ],
    "cc0": [
        (LINK, "creativecommons", "creativecommons org publicdomain zero"),
        (
            TEXT,
            "neighboring rights",
            "(?:waived|dedicated) all copyright and related (?:or|and) neighboring rights",
        ),
        (NAME, "creative commons", "creative commons (?:zero|cc0)"),
        (NAME, "cc0", f"cc0 (?:1 0|{LICENSE}|public domain)|(?:under|{LICENSE}) cc0"),
    ],
    "creative-commons": [
        (HINT, "creative commons", f"creative commons (?:{LICENSE}|lizenz)")
    ],
    "odbl": [
        (LINK, "opendatacommons", "opendatacommons org licenses odbl"),
        (NAME, "open database", f"open database {LICENSE}"),
        (HINT, "odbl", "odbl"),
    ],
    "odc-by": [
        (LINK, "opendatacommons", "opendatacommons org licenses by"),
        (NAME, "open data commons", f"open data commons attribution {LICENSE}"),
        (HINT, "odc by", "odc by"),
    ],
    "pddl": [
        (LINK, "opendatacommons", "opendatacommons org licenses pddl"),
        (NAME, "domain dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ],
    "ogl": [
        (
            LINK,
            "nationalarchives",
            "nationalarchives gov uk doc open government licence",
        ),
        (NAME, "open government", f"open government {LICENSE}"),
    ],
    "cdla": [
        (NAME, "community data", f"community data {LICENSE} agreement"),
        (HINT, "cdla", "cdla (?:permissive|sharing)"),
    ],
    "etalab": [
        (
            NAME,
            "licence ouverte",
            "licence ouverte (?:open licence|etalab|version 2|2 0)",
        )
    ],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "free-art": [(NAME, "art li", f"free art {LICENSE}|licence art libre")],
}

NO_RIGHTS_RESERVED = {
    "unlicense": [
        (TAG, "spdx", f"{SPDX} unlicense"),
        (
            TEXT,
            "unencumbered",
            "this is free and unencumbered software released into the public domain",
        ),
        (LINK, "unlicense", "unlicense org"),
        (NAME, "unlicense", "the unlicense"),
    ],
    "public-domain": [
        (LINK, "creativecommons", "creativecommons org publicdomain mark"),
        (TEXT, "disclaims copyright", "the authors? disclaims copyright to this"),
        (
            NAME,
            "public domain",
            "(?:released|placed|dedicated) (?:in|into|to) the public domain",
        ),
        (
            HINT,
            "public domain",
            "this (?:work|file|code|software|image|text|book) is in the public domain",
        ),
    ],
    "wtfpl": [(NAME, "wtfpl", "wtfpl")],
    "beerware": [(NAME, "beer", f"beer ?ware {LICENSE}")],
}

RESTRICTED = {
    "sspl-1": [
        (TAG, "spdx", f"{SPDX} sspl 1 0"),
        (NAME, "side public", f"server side public {LICENSE}"),
    ],
    "busl-1.1": [
        (TAG, "spdx", f"{SPDX} busl 1 1"),
        (NAME, "business source", f"business source {LICENSE}"),
    ],
    "elastic": [(NAME, "elastic licen", f"elastic {LICENSE}")],
    "commons-clause": [(NAME, "commons clause", "commons clause")],
    "polyform": [
        (
            NAME,
            "polyform",
            "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
        )
    ],
    "json": [(TEXT, "not evil", "the software shall be used for good not evil")],
    "openrail": [
        (NAME, "responsible ai", f"responsible ai {LICENSE}"),
        (HINT, "openrail", "openrail"),
    ],
    "non-commercial": [
        (HINT, "commercial", f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only"),
        (
            HINT,
            "commercial use",
            "commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted|not allowed)",
        ),
    ],
    "no-machine-learning": [
        (
            TEXT,
            "be used",
            "may not be used (?:to train|for training) (?:ai|artificial intelligence|machine learning)",
        ),
        (
            TEXT,
            "data mining",
            "rights (?:are )?reserved including (?:those|rights) for text and data mining",
        ),
    ],
    "proprietary": [
        (
            TEXT,
            "be reproduced",
            "no part of this (?:publication|book|work|document|website) may be reproduced",
        ),
        (
            TEXT,
            "unauthori",
            "unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,10}prohibited",
        ),
        (
            NAME,
            "proprietary",
            "proprietary and confidential|confidential and proprietary",
        ),
        (HINT, "end user", f"end user {LICENSE} agreement"),
    ],
    "all-rights-reserved": [
        (HINT, "rights reserved", "all rights reserved"),
        (HINT, "rechte vorbehalten", "alle rechte vorbehalten"),
        (HINT, "droits réservés", "tous droits réservés"),
        (
            HINT,
            "derechos",
            "todos los derechos reservados|reservados todos los derechos",
        ),
        (HINT, "diritti", "tutti i diritti (?:sono )?riservati"),
        (HINT, "direitos reservados", "todos os direitos reservados"),
        (HINT, "rechten voorbehouden", "alle rechten voorbehouden"),
    ],
}

# Phrases that mention a license without granting it. They suppress the detections they contain or overlap.
NEGATIONS = [
    (
        TAG,
        " under",
        "(?:not|no longer|never) (?:licen[sc]ed|released|distributed|available) under(?: [^ ]+){1,2}",
    ),
    (TAG, "compatible with", "(?:in)?compatible with(?: [^ ]+){1,2}"),
    (TAG, "not covered by", "not covered by(?: [^ ]+){1,2}"),
]

RULES = (
    *(
        LicenseRule(label, NAME, phrase, phrase, pinned=True)
        for phrase, label in PINNED_PHRASES.items()
    ),
    *(LicenseRule(None, *negation) for negation in NEGATIONS),
    *(
        LicenseRule(label, *signature)
        for category in (
            PERMISSIVE,
            COPYLEFT,
            CONTENT_AND_DATA,
            NO_RIGHTS_RESERVED,
            RESTRICTED,
        )
        for label, signatures in category.items()
        for signature in signatures
    ),
)
