"""Signatures for detecting licences and rights-reserved notices, in order of precedence.

A signature is a regular expression matched against normalized text: lowercase words joined by single spaces, so
"CC BY-NC 4.0" becomes `cc by nc 4 0`. An `@` marks the keyword, a literal word that every match contains. The
pattern is evaluated only where the keyword occurs, and may span up to `MAX_KEYWORD_DISTANCE` words on either side.
"""

import re
from typing import NamedTuple

MAX_KEYWORD_DISTANCE = 16

# Rule priorities, also used as the detection confidence in percent.
DENIAL = 100
TAG = 99
WORDING = 95
VARIANT = 85
NAME = 70
PHRASE = 60
ACRONYM = 45
NOTICE = 30

# Literal phrases that are always reported, regardless of context.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Macros expanded in the signatures below.
_PATTERN_MACROS = {
    "LICENSED": "(?:licen[sc]ed|released|distributed|published|available|provided|offered|covered)",
    "LICENSE": "licen[sc]e",
    "UNDER": "under(?: the terms of)?(?: the| an?)?",
    "VERSION": "(?:version |v |v)?",
    "SPDX": "@spdx license identifier",
    "CCLINK": "@creativecommons org",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
}

_SIGNATURES = {
    # Denial rules have no label; they only suppress matches of the licence they mention.
    DENIAL: {
        None: [
            "(?:not|never|no longer) LICENSED UNDER @gnu (?:lesser |affero )?general public LICENSE",
            "(?:not|never|no longer) LICENSED UNDER (?:gnu )?@gpl",
            "(?:not|never|no longer) LICENSED UNDER @mit",
            "(?:not|never|no longer) LICENSED UNDER @apache",
            "(?:not|never|no longer) LICENSED UNDER @bsd",
            "(?:not|never|no longer) LICENSED UNDER creative @commons",
            "not (?:yet )?in the public @domain",
            "(?:in)?compatible with the (?:gnu )?@gpl",
        ],
    },
    TAG: {
        "agpl": ["SPDX agpl [13] 0"],
        "lgpl": ["SPDX lgpl (?:2 [01]|3 0)"],
        "gpl": ["SPDX gpl [123] 0"],
        "gfdl": ["SPDX gfdl 1 [123]"],
        "apache": ["SPDX apache (?:1 [01]|2 0)"],
        "mit-0": ["SPDX mit 0"],
        "mit": ["SPDX mit"],
        "0bsd": ["SPDX 0bsd"],
        "bsd": ["SPDX bsd [1-4] clause"],
        "isc": ["SPDX isc"],
        "mpl": ["SPDX mpl (?:1 [01]|2 0)"],
        "epl": ["SPDX epl [12] 0"],
        "eupl": ["SPDX eupl 1 [012]"],
        "cddl": ["SPDX cddl 1 [01]"],
        "boost": ["SPDX bsl 1 0"],
        "zlib": ["SPDX zlib"],
        "artistic": ["SPDX artistic [12] 0"],
        "unlicense": ["SPDX unlicense"],
        "cc0": ["SPDX cc0 1 0"],
        "ofl": ["SPDX ofl 1 [01]"],
        "busl": ["SPDX busl 1 1"],
        "sspl": ["SPDX sspl 1 0"],
    },
    WORDING: {
        "agpl": [
            "@gnu org licenses agpl",
            "all users interacting with it @remotely through a computer network",
        ],
        "lgpl": [
            "@gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)",
            "received a copy of the @gnu (?:lesser|library) general public LICENSE",
        ],
        "gfdl": [
            "@gnu org (?:licenses|copyleft) (?:old licenses )?fdl",
            "with no @invariant sections (?:with )?no front cover texts",
        ],
        "gpl": [
            "@gnu org (?:licenses|copyleft) (?:old licenses )?gpl",
            "received a copy of the @gnu general public LICENSE",
            "@redistribute it and or modify it under the terms of the gnu general public LICENSE",
        ],
        "apache": [
            "@apache org licenses license (?:1 [01]|2 0)",
            "licensed to the @apache software foundation",
            "includes software developed (?:by|at) the @apache software foundation",
        ],
        "boost": [
            "permission is @hereby granted free of charge to any person or organization obtaining a copy",
            "@boost org license 1 0",
        ],
        "ofl": [
            "permission is @hereby granted free of charge to any person obtaining a copy of the font software",
            "scripts @sil org ofl",
        ],
        "unicode": [
            "permission is @hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data",
        ],
        "mit": [
            "permission is @hereby granted free of charge to any person obtaining a copy",
            "this permission notice shall be included in all copies or @substantial portions of the software",
            "@opensource org licenses? mit",
        ],
        "isc": [
            "distribute this software for any purpose with or without fee is @hereby granted provided that",
            "@opensource org licenses? isc",
        ],
        "0bsd": [
            "distribute this software for any purpose with or without fee is @hereby granted"
        ],
        "postgresql": [
            "without fee and without a written agreement is @hereby granted"
        ],
        "hpnd": [
            "and its documentation for any purpose and without fee is @hereby granted"
        ],
        "bsd": [
            "@redistribution and use in source and binary forms with or without modification are permitted",
            "@redistributions of source code must retain the above copyright notice",
            "@redistributions in binary form must reproduce the above copyright notice",
            "@opensource org licenses? bsd",
        ],
        "mpl": [
            "source code form is subject to the terms of the @mozilla public LICENSE",
            "@mozilla org mpl",
        ],
        "epl": [
            "@eclipse org legal epl",
            "are made available under the terms of the @eclipse public LICENSE",
        ],
        "eupl": [
            "approved by the european commission subsequent versions of the @eupl"
        ],
        "cddl": ["include this @cddl header in each file"],
        "zlib": [
            "the origin of this software must not be @misrepresented",
            "altered source versions must be @plainly marked as such",
        ],
        "openssl": ["includes software developed by the @openssl project"],
        "artistic": [
            "under the same terms as (?:the )?@perl(?: 5)?(?: programming language system)? itself"
        ],
        "unlicense": [
            "free and @unencumbered software released into the public domain",
            "@unlicense org",
        ],
        "beerware": ["you can buy me a @beer in return"],
        "json": ["the software shall be used for good not @evil"],
        "fsfap": [
            "are permitted in any medium without @royalty provided the copyright notice"
        ],
        "cc-by-nc-nd": ["CCLINK licenses by (?:nc nd|nd nc)"],
        "cc-by-nc-sa": ["CCLINK licenses by nc sa"],
        "cc-by-nc": ["CCLINK licenses by nc"],
        "cc-by-nd": ["CCLINK licenses by nd"],
        "cc-by-sa": ["CCLINK licenses by sa"],
        "cc-by": [
            "CCLINK licenses by",
            "permits @unrestricted use distribution and reproduction in any medium",
        ],
        "cc0": [
            "CCLINK publicdomain zero",
            "@waived all copyright and related or neighbou?ring rights",
        ],
        "public-domain": [
            "CCLINK publicdomain mark",
            "the author @disclaims copyright to this source code",
        ],
        "odbl": ["@opendatacommons org licenses odbl"],
        "odc-by": ["@opendatacommons org licenses by"],
        "pddl": ["@opendatacommons org licenses pddl"],
        "ogl": ["@nationalarchives gov uk doc open government licence"],
    },
    VARIANT: {
        "agpl": [
            "(?:gnu )?@affero (?:general public LICENSE|gpl)",
            "@gnu agpl(?:v?3)?",
        ],
        "lgpl": [
            "(?:gnu )?@lesser (?:gnu )?(?:general public LICENSE|gpl)",
            "@gnu library general public LICENSE",
            "@gnu lgpl(?:v?[23])?",
        ],
        "gpl": [
            "@gnu general public LICENSE VERSION[123]",
            "version [123] of the @gnu general public LICENSE",
        ],
        "apache": [
            "@apache (?:software )?LICENSE VERSION(?:1 [01]|2(?: 0)?)",
            "@apache VERSION2(?: 0)? LICENSEd?",
        ],
        "mit-0": ["@mit no attribution", "@mit 0 LICENSE"],
        "0bsd": ["zero clause @bsd", "@bsd zero clause"],
        "bsd": [
            "@bsd (?:[234]|two|three|four) clause",
            "(?:[234]|two|three|four) clause @bsd",
            "(?:new|modified|revised|simplified|original|clear) @bsd LICENSE",
        ],
        "cc-by-nc-nd": [
            "@cc by (?:nc nd|nd nc)",
            "@attribution NONCOMMERCIAL NODERIVATIVES",
            "@namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
            "@attribution pas d.utilisation commerciale pas de modification",
            "(?:atribución|reconocimiento) @nocomercial sin(?:obra)?derivadas?",
        ],
        "cc-by-nc-sa": [
            "@cc by nc sa",
            "@attribution NONCOMMERCIAL SHAREALIKE",
            "@namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
            "@attribution pas d.utilisation commerciale partage dans les mêmes conditions",
            "(?:atribución|reconocimiento) @nocomercial compartirigual",
        ],
        "cc-by-nc": [
            "@cc by nc",
            "@attribution NONCOMMERCIAL",
            "@namensnennung nicht ?kommerziell",
            "@attribution pas d.utilisation commerciale",
            "(?:atribución|reconocimiento) @nocomercial",
        ],
        "cc-by-nd": [
            "@cc by nd",
            "@attribution NODERIVATIVES",
            "@namensnennung keine ?bearbeitung(?:en)?",
            "@attribution pas de modification",
            "(?:atribución|reconocimiento) @sinderivadas",
        ],
        "cc-by-sa": [
            "@cc by sa",
            "@attribution SHAREALIKE",
            "@namensnennung weitergabe unter gleichen bedingungen",
            "@attribution partage dans les mêmes conditions",
            "(?:atribución|reconocimiento) @compartirigual",
        ],
        "cc-by": [
            "@cc by (?:[1-4] 0|2 5)",
            "creative @commons (?:attribution|namensnennung|atribución|reconocimiento)",
            "@attribution [1-4] [05] (?:international|unported|generic)",
        ],
        "cc0": [
            "@cc0 1 0(?: universal)?(?: public domain dedication)?",
            "creative @commons (?:zero|cc0)",
            "@cc zero",
        ],
        "odc-by": ["open data @commons attribution LICENSE"],
        "pddl": ["open data @commons public domain dedication"],
    },
    NAME: {
        "gfdl": [
            "@gnu free documentation LICENSE",
            "@gnu fdl",
            "@gnu lizenz für freie dokumentation",
        ],
        "gpl": [
            "@gnu (?:general )?public LICENSE",
            "@gnu gpl(?:v?[123])?",
            "LICENSED UNDER @gpl",
            "licence publique générale @gnu",
            "licencia pública general (?:de )?@gnu",
        ],
        "apache": [
            "@apache (?:software )?(?:LICENSE|lizenz)",
            "LICENSED UNDER @apache",
            "licenc(?:e|ia) @apache",
        ],
        "mit": [
            "LICENSED UNDER @mit",
            "@mit (?:style |x11 )?LICENSEd?",
            "@expat LICENSE",
            "unter der @mit lizenz",
        ],
        "bsd": [
            "@bsd (?:style |like )?LICENSEd?",
            "LICENSED UNDER @bsd",
            "@freebsd LICENSE",
        ],
        "isc": ["@isc LICENSEd?"],
        "mpl": ["@mozilla public LICENSE"],
        "epl": ["@eclipse public LICENSE"],
        "eupl": ["@european union public LICENSE"],
        "cddl": ["common development and @distribution LICENSE"],
        "cecill": ["@cecill (?:[bc] )?(?:free software )?LICENSE", "licence @cecill"],
        "boost": ["@boost software LICENSE"],
        "zlib": ["@zlib (?:libpng )?LICENSE"],
        "artistic": [
            "(?:perl|clarified) @artistic LICENSE",
            "@artistic LICENSE VERSION[12] 0",
        ],
        "psf": ["@python software foundation LICENSE", "@psf LICENSE"],
        "php": ["@php LICENSE"],
        "postgresql": ["@postgresql LICENSE"],
        "openssl": ["@openssl LICENSE"],
        "ncsa": ["@ncsa open source LICENSE"],
        "afl": ["@academic free LICENSE"],
        "ecl": ["@educational community LICENSE"],
        "upl": ["universal @permissive LICENSE"],
        "ms-pl": ["@microsoft public LICENSE"],
        "ms-rl": ["@microsoft reciprocal LICENSE"],
        "lppl": ["@latex project public LICENSE"],
        "ofl": ["(?:sil )?open @font LICENSE"],
        "unicode": ["@unicode (?:inc )?LICENSE"],
        "w3c": ["@w3c (?:software (?:and document |notice and )?|document )LICENSE"],
        "mulan": ["@mulan (?:psl|permissive software LICENSE)"],
        "odbl": ["open @database LICENSE"],
        "cdla": ["community data LICENSE @agreement"],
        "ogl": ["open @government LICENSE"],
        "etalab": ["licence @ouverte"],
        "dl-de": ["@datenlizenz deutschland"],
        "free-art": ["licence art @libre"],
        "gutenberg": ["project @gutenberg (?:tm )?LICENSE"],
        "unlicense": ["the @unlicense"],
        "beerware": ["@beer ware LICENSE"],
        "busl": ["@business source LICENSE"],
        "sspl": ["@server side public LICENSE"],
        "elastic": ["@elastic LICENSE"],
        "polyform": [
            "@polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)"
        ],
        "commons-clause": ["@commons clause (?:LICENSE|restriction)"],
        "openrail": ["@creativeml open ?rail"],
        "public-domain": [
            "(?:dedicated to|released into|placed in(?:to)?|work is in) the public @domain"
        ],
    },
    ACRONYM: {
        "agpl": ["@agpl", "@agplv3"],
        "lgpl": ["@lgpl", "@lgplv2", "@lgplv3"],
        "gpl": ["@gpl (?:VERSION[23]|LICENSEd?)", "@gplv2", "@gplv3"],
        "gfdl": ["@gfdl"],
        "mpl": ["@mpl VERSION(?:1 1|2 0)"],
        "epl": ["@epl VERSION[12] 0"],
        "eupl": ["@eupl"],
        "cddl": ["@cddl (?:VERSION1 [01]|LICENSE)"],
        "osl": ["@osl VERSION[123] [01]"],
        "lppl": ["@lppl"],
        "odbl": ["@odbl"],
        "odc-by": ["@odc by"],
        "cc0": ["@cc0"],
        "wtfpl": ["@wtfpl"],
        "openrail": ["@openrail"],
        "creative-commons": [
            "creative @commons (?:LICENSE|lizenz)",
            "(?:LICENSED UNDER|licenc(?:e|ia)) creative @commons",
        ],
    },
    NOTICE: {
        "all-rights-reserved": [
            "all rights (?:are )?@reserved",
            "alle rechte @vorbehalten",
            "tous @droits réservés",
            "todos los derechos @reservados",
            "todos os direitos @reservados",
            "tutti i diritti (?:sono )?@riservati",
            "alle rechten @voorbehouden",
        ],
        "proprietary": [
            "@proprietary and confidential",
            "confidential and @proprietary",
            "no part of this (?:publication|book|document|work|website) may be @reproduced",
            "@unauthorized (?:copying|reproduction|distribution)(?: [a-z]+){0,8} is (?:strictly )?prohibited",
        ],
        "non-commercial": [
            "for (?:personal (?:and )?)?non @commercial (?:use|purposes) only"
        ],
    },
}


class LicenseRule(NamedTuple):
    """A licence detection rule. Matches of a base rule are reported even if another rule suppresses them."""

    label: str | None
    priority: int
    pattern: str
    is_base: bool = False

    @property
    def keyword(self) -> str:
        """The literal word, marked with `@`, that every match must contain."""
        return re.search("@([a-z0-9]+)", self.pattern)[1]


def _expand_macros(pattern: str) -> str:
    return re.sub(
        "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], pattern
    )


RULES = (
    *(
        LicenseRule(label, priority, _expand_macros(pattern))
        for priority, patterns_by_label in _SIGNATURES.items()
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    ),
    *(
        LicenseRule(label, PHRASE, f"@{phrase}", is_base=True)
        for phrase, label in BASE_PHRASES.items()
    ),
)
