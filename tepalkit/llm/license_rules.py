"""Signature rules for software, content and data licenses.

Patterns match whole words in normalised text: lowercased, with each run of ASCII punctuation or whitespace collapsed
to one space, so "Version 2.0" becomes ``version 2 0``. A pattern must match at most ``MAX_RULE_WORDS`` words and have
no alternation outside parentheses. Its literal words outside parentheses are its keywords.
"""

from __future__ import annotations

import re
from typing import NamedTuple

MAX_RULE_WORDS = 40

_KEYWORDS_PER_RULE = 3
_VERSION = "(version |ver |v ?)?"
_LICENSE = "licen[sc]e"


class LicenseRule(NamedTuple):
    """A license signature. ``base`` marks plain phrases whose matches are all counted, even when suppressed."""

    label: str
    pattern: str
    confidence: float
    base: bool = False

    @property
    def keywords(self) -> list[str]:
        """Return the longest literal words that every match must contain, up to ``_KEYWORDS_PER_RULE``."""
        masked_pattern, num_replaced = self.pattern, 1
        while num_replaced:
            masked_pattern, num_replaced = re.subn(
                r"\([^()]*\)|\[[^\]]*\]| \?", "#", masked_pattern
            )
        words = {word for word in masked_pattern.split(" ") if word.isalnum()}
        return sorted(words, key=lambda word: (-len(word), word))[:_KEYWORDS_PER_RULE]


# SPDX license list identifiers, as used in "SPDX-License-Identifier:" tags.
_SPDX_IDS = """
    0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 blueoak-1.0.0 bsd-2-clause bsd-3-clause bsd-4-clause
    bsl-1.0 busl-1.1 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 ecl-2.0 elastic-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2
    gfdl-1.3 gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 lppl-1.3c mit mit-0 mpl-1.1 mpl-2.0 ms-pl ms-rl
    mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 osl-3.0 postgresql psf-2.0 sspl-1.0 unlicense upl-1.0 wtfpl zlib
""".split()

# Excerpts from license texts and standard headers.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "mit",
        "to use copy modify merge publish distribute sublicense and or sell copies of the software",
    ),
    ("x11", "the name of the x consortium shall not be used in advertising"),
    (
        "isc",
        "permission to use copy modify and (or )?distribute this software for any purpose with or without fee",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor license agreements",
    ),
    (
        "apache-2.0",
        "unless required by applicable law or agreed to in writing software distributed under the license",
    ),
    ("apache-2.0", "terms and conditions for use reproduction and distribution"),
    (
        "apache-1.1",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-3-clause",
        "be used to endorse or promote products derived from this software without specific prior",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("agpl-3.0", "remote network interaction use with the gnu general public license"),
    (
        "agpl",
        "you should have received a copy of the gnu affero general public license",
    ),
    (
        "lgpl",
        "you should have received a copy of the gnu (lesser|library) general public license",
    ),
    ("gpl", "you should have received a copy of the gnu general public license"),
    (
        "gpl-3.0",
        "the gnu general public license is a free copyleft license for software and other kinds of works",
    ),
    (
        "gpl-2.0",
        "the licenses for most software are designed to take away your freedom to share and change it",
    ),
    ("gfdl", "with no invariant sections no front cover texts and no back cover texts"),
    ("gfdl", "permission is granted to copy distribute and or modify this document"),
    (
        "classpath-exception",
        "give you permission to link this library with independent modules",
    ),
    (
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license( v 2 0)?",
    ),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "epl",
        "this program and the accompanying materials are made available under the terms",
    ),
    ("cddl", "when distributing covered code include this cddl header in each file"),
    (
        "eupl",
        "as soon (as )?they will be approved by the european commission subsequent versions of the eupl",
    ),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "to any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "has waived all copyright and related or neighbou?ring rights"),
    ("cc0-1.0", "dedicated all copyright and related and neighbou?ring rights"),
    ("ofl-1.1", "to any person obtaining a copy of the font software"),
    ("artistic", "modify it under the same terms as perl itself"),
    ("ruby", "under the same terms as ruby( itself)?"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("openssl", "this product includes software developed by the openssl project"),
    ("php-3.01", "this source file is subject to version 3 01 of the php license"),
    ("psf-2.0", "this license agreement is between the python software foundation"),
    ("ncsa", "to deal with the software without restriction"),
    ("json", "the software shall be used for good not evil"),
    ("beerware", "you can buy me a beer in return"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("unicode", "to any person obtaining a copy of (the unicode )?data files"),
    ("blessing", "the author disclaims copyright to this source code"),
    (
        "ogl-uk",
        "contains public sector information licensed under the open government licence",
    ),
    (
        "proprietary",
        "no part of this (publication|book|document|work|website) may be (reproduced|copied)",
    ),
    (
        "proprietary",
        "unauthori[sz]ed (copying|reproduction|use) (of this [a-z]+ )?is( strictly)? prohibited",
    ),
    ("proprietary", "may not be published broadcast rewritten or redistributed"),
)

# URLs where the licenses are published.
_URL_PATTERNS = (
    ("apache-2.0", "apache org licenses license 2 0"),
    ("mit", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org licenses? isc"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl", "gnu org licenses (old licenses )?lgpl"),
    ("gpl", "gnu org (licenses|licenses old licenses|copyleft) gpl"),
    ("gfdl", "gnu org (licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla org (en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("bsl-1.0", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("cc0-1.0", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "scripts sil org ofl"),
)

_FSF_CLAUSE = "(as published by the free software foundation (either )?)?"

# License names with a version.
_VERSIONED_NAMES = (
    (
        "agpl-3.0",
        f"(gnu )?affero general public {_LICENSE} {_FSF_CLAUSE}{_VERSION}3( 0)?",
    ),
    ("agpl-3.0", f"agpl {_VERSION}3( 0)?"),
    ("agpl-3.0", "agplv3"),
    (
        "lgpl-3.0",
        f"(gnu )?lesser general public {_LICENSE} {_FSF_CLAUSE}{_VERSION}3( 0)?",
    ),
    ("lgpl-2.1", f"(gnu )?lesser general public {_LICENSE} {_FSF_CLAUSE}{_VERSION}2 1"),
    (
        "lgpl-2.0",
        f"(gnu )?library general public {_LICENSE} {_FSF_CLAUSE}{_VERSION}2( 0)?",
    ),
    ("lgpl-3.0", f"lgpl {_VERSION}3( 0)?"),
    ("lgpl-2.1", f"lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgplv3"),
    ("lgpl-2.1", "lgplv2 1"),
    ("gpl-3.0", f"(gnu )?general public {_LICENSE} {_FSF_CLAUSE}{_VERSION}3( 0)?"),
    ("gpl-2.0", f"(gnu )?general public {_LICENSE} {_FSF_CLAUSE}{_VERSION}2( 0)?"),
    ("gpl-3.0", f"gpl {_VERSION}3( 0)?"),
    ("gpl-2.0", f"gpl {_VERSION}2( 0)?"),
    ("gpl-3.0", "gplv3"),
    ("gpl-2.0", "gplv2"),
    ("gfdl-1.3", f"(gnu )?free documentation {_LICENSE} {_VERSION}1 3"),
    ("gfdl-1.2", f"(gnu )?free documentation {_LICENSE} {_VERSION}1 2"),
    ("apache-2.0", f"apache (software )?{_LICENSE} {_VERSION}2( 0)?"),
    ("apache-2.0", f"apache {_VERSION}2( 0)? {_LICENSE}d?"),
    ("apache-1.1", f"apache (software )?{_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", f"mozilla public {_LICENSE} {_VERSION}2( 0)?"),
    ("mpl-1.1", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", f"mpl {_VERSION}2 0"),
    ("mpl-1.1", f"mpl {_VERSION}1 1"),
    ("epl-2.0", f"eclipse public {_LICENSE} {_VERSION}2( 0)?"),
    ("epl-1.0", f"eclipse public {_LICENSE} {_VERSION}1( 0)?"),
    ("eupl-1.2", f"european union public {_LICENSE} {_VERSION}1 2"),
    ("eupl-1.1", f"european union public {_LICENSE} {_VERSION}1 1"),
    ("eupl-1.2", f"eupl {_VERSION}1 2"),
    (
        "cddl-1.0",
        f"common development and distribution {_LICENSE} (cddl )?{_VERSION}1 0",
    ),
    (
        "cddl-1.1",
        f"common development and distribution {_LICENSE} (cddl )?{_VERSION}1 1",
    ),
    ("artistic-2.0", f"artistic {_LICENSE} {_VERSION}2( 0)?"),
    ("artistic-1.0", f"artistic {_LICENSE} {_VERSION}1( 0)?"),
    ("afl-3.0", f"academic free {_LICENSE} (afl )?{_VERSION}3( 0)?"),
    ("osl-3.0", f"open software {_LICENSE} (osl )?{_VERSION}3( 0)?"),
    ("ecl-2.0", f"educational community {_LICENSE} {_VERSION}2( 0)?"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-4-clause", f"(4 clause|four clause|original) bsd {_LICENSE}"),
    ("bsd-3-clause", f"(3 clause|three clause|new|modified|revised) bsd {_LICENSE}"),
    ("bsd-2-clause", f"(2 clause|two clause|simplified) bsd {_LICENSE}"),
    ("0bsd", "(0|zero) clause bsd"),
    ("0bsd", "bsd zero clause"),
    ("mit-0", "mit no attribution"),
    ("cc0-1.0", "cc0 1 0( universal)?"),
    ("ogl-uk-3.0", f"open government {_LICENSE} {_VERSION}3( 0)?"),
    ("dl-de-by-2.0", "datenlizenz deutschland (– )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz deutschland (– )?zero"),
)

# Short and long names for each combination of Creative Commons license terms.
_CC_TERMS = (
    ("by nc nd", "attribution non ?commercial no ?deriv(s|atives|ative works)"),
    ("by nc sa", "attribution non ?commercial share ?alike"),
    ("by nc", "attribution non ?commercial"),
    ("by nd", "attribution no ?deriv(s|atives|ative works)"),
    ("by sa", "attribution share ?alike"),
    ("by", "attribution"),
)

_BASE_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# License names without a version.
_NAMES = (
    ("agpl", f"(gnu )?affero general public {_LICENSE}"),
    ("lgpl", f"(gnu )?(lesser|library) general public {_LICENSE}"),
    ("agpl", "gnu (agpl|affero gpl)"),
    ("lgpl", "gnu lgpl"),
    ("gpl", "gnu gpl"),
    ("gpl", "general public licence"),
    ("gpl", "licence publique générale gnu"),
    ("gpl", "licencia pública general (de )?gnu"),
    ("gfdl", f"(gnu )?free documentation {_LICENSE}"),
    ("mit", "mit licence"),
    ("mit", "mit licensed"),
    ("mit", "licensed under (the )?mit"),
    ("mit", "sous licence mit"),
    ("mit", "licencia mit"),
    ("mit", "unter der mit lizenz"),
    ("mit", f"expat {_LICENSE}"),
    ("x11", f"x11 {_LICENSE}"),
    ("apache", f"apache (licence|lizenz|software {_LICENSE})"),
    ("apache", "(licence|licencia) apache"),
    ("bsd", f"bsd (style )?{_LICENSE}d?"),
    ("isc", f"isc {_LICENSE}"),
    ("mpl", f"mozilla public {_LICENSE}"),
    ("epl", f"eclipse public {_LICENSE}"),
    ("edl", f"eclipse distribution {_LICENSE}"),
    ("eupl", f"european union public {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE}"),
    ("cpl", f"common public {_LICENSE}"),
    ("cpal", f"common public attribution {_LICENSE}"),
    ("cecill", f"cecill ([bc] )?(free software )?{_LICENSE}"),
    ("artistic", f"(perl|clarified) artistic {_LICENSE}"),
    ("afl", f"academic free {_LICENSE}"),
    ("osl", f"open software {_LICENSE}"),
    ("bsl-1.0", f"boost software {_LICENSE}"),
    ("zlib", f"zlib (libpng )?{_LICENSE}"),
    ("psf-2.0", f"python software foundation {_LICENSE}"),
    ("php", f"php {_LICENSE}"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("ncsa", f"ncsa open source {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", f"apple public source {_LICENSE}"),
    ("upl-1.0", f"universal permissive {_LICENSE}"),
    ("lppl", f"latex project public {_LICENSE}"),
    ("zpl", f"zope public {_LICENSE}"),
    ("w3c", f"w3c (software|document|software and document) (notice and )?{_LICENSE}"),
    ("ofl-1.1", f"(sil )?open font {_LICENSE}"),
    ("mulanpsl", f"mulan (psl|permissive software {_LICENSE})"),
    ("blueoak-1.0.0", f"blue oak model {_LICENSE}"),
    ("unlicense", "the unlicense"),
    ("wtfpl", "wtfpl"),
    ("sspl-1.0", f"server side public {_LICENSE}"),
    ("busl-1.1", f"business source {_LICENSE}"),
    ("elastic", f"elastic {_LICENSE}"),
    ("commons-clause", f"commons clause {_LICENSE} condition"),
    (
        "polyform",
        f"polyform (noncommercial|shield|strict|small business|perimeter) {_LICENSE}",
    ),
    ("hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "creativeml open ?rail( m)?"),
    ("odbl-1.0", f"open database {_LICENSE}"),
    ("odbl-1.0", "odbl"),
    ("odc-by-1.0", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", f"public domain dedication and {_LICENSE}"),
    ("cdla", f"community data {_LICENSE} agreement"),
    ("ogl-uk", f"open government {_LICENSE}"),
    ("etalab", "licence ouverte"),
    ("fal", f"free art {_LICENSE}"),
    ("fal", "licence art libre"),
    ("cc0-1.0", "creative commons (zero|cc0)"),
)

# Rights notices that do not name a specific license.
_NOTICES = (
    ("cc", f"creative commons ({_LICENSE}d?|lizenz)"),
    ("public-domain", "(released|placed|dedicated) (in|into|to) the public domain"),
    (
        "public-domain",
        "this (work|file|image|text|software|code) is in the public domain",
    ),
    ("public-domain", "gemeinfrei"),
    ("public-domain", "dans le domaine public"),
    ("public-domain", "(de|en el) dominio público"),
    ("non-commercial", "for (personal )?(and )?non ?commercial (use|purposes) only"),
    ("research-only", "for (academic |non ?commercial )?research (use|purposes) only"),
    (
        "no-ai-training",
        "not be used (to train|for training) (ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "text and data mining (rights )?(are |is )?(reserved|prohibited)",
    ),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", f"end user {_LICENSE} agreement"),
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits réservés"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "alle rechten voorbehouden"),
    ("some-rights-reserved", "some rights reserved"),
)


def _build_cc_signatures(version: str) -> list[tuple[str, str]]:
    """Build URL, short-name and long-name signatures for each Creative Commons license; ``version`` may be empty."""
    return [
        (
            "-".join(["cc", *short_name.split(), *version.split()]),
            f"{name} {version.replace('.', ' ')}".strip(),
        )
        for short_name, long_name in _CC_TERMS
        for name in (
            f"creativecommons org licenses {short_name}",
            f"cc {short_name}",
            f"creative commons {long_name}",
        )
    ]


# Ordered from highest to lowest priority.
RULES = (
    *(
        LicenseRule(name, "spdx license identifier " + re.sub("[-.]", " ", name), 1.0)
        for name in _SPDX_IDS
    ),
    *(LicenseRule(*signature, 0.95) for signature in _LICENSE_TEXT_PATTERNS),
    *(
        LicenseRule(*signature, 0.9)
        for signature in (*_URL_PATTERNS, *_VERSIONED_NAMES)
    ),
    *(
        LicenseRule(*signature, 0.9)
        for version in ("4.0", "3.0", "2.0")
        for signature in _build_cc_signatures(version)
    ),
    *(LicenseRule(*signature, 0.7, base=True) for signature in _BASE_PHRASES),
    *(
        LicenseRule(*signature, 0.7)
        for signature in (*_NAMES, *_build_cc_signatures(""))
    ),
    *(LicenseRule(*signature, 0.4) for signature in _NOTICES),
)
