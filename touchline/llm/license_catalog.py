"""Sentence patterns and ordered matching rules for licence detection.

Patterns match normalised sentences: lowercased, with ``licence`` replaced by ``license``, all
punctuation except decimal points by single spaces, and ``v3`` or ``version 3.0`` by ``3``.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the consecutive sentence ids that identify it; ``?`` marks an optional one."""

    license: str
    category: str
    sentences: str


# Matches "licensed under" and equivalent phrases, unless negated.
_LICENSED_UNDER = (
    r"(?<!\b(?:not|never|no longer|isn t|aren t) (?:be |been )?)"
    r"(?:(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    r"|governed by|subject to|spdx license identifier)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_VERSION_BOUNDARY = r"(?![.\d])"

# Licences identifiable from a single sentence: (SPDX identifier, category, name pattern).
_NAMED_LICENSES = [
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)? 2"),
    ("MIT", "permissive", r"(?:mit|expat)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    ("ISC", "permissive", r"isc"),
    ("Zlib", "permissive", r"zlib"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1(?![.\d]))"),
    ("MPL-2.0", "copyleft", r"(?:mozilla public license|mpl) 2"),
    ("EPL-2.0", "copyleft", r"(?:eclipse public license|epl) 2"),
    ("GFDL", "copyleft", r"(?:gnu free documentation license|gfdl)"),
    (
        "CC0-1.0",
        "public_domain",
        r"(?:creative commons )?(?:cc0|creative commons zero)",
    ),
    ("Unlicense", "public_domain", r"unlicense"),
]

# Creative Commons licences: (licence elements, category, elements pattern).
_CC_BY = "(?:cc|creative commons) (?:by|attribution)"
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_SA = " (?:sa|share ?alike)"
_CREATIVE_COMMONS = [
    ("BY-NC-ND", "non_commercial", _NC + _ND),
    ("BY-NC-SA", "non_commercial", _NC + _SA),
    ("BY-NC", "non_commercial", _NC),
    ("BY-ND", "no_derivatives", _ND),
    ("BY-SA", "copyleft", _SA),
    ("BY", "permissive", ""),
]
_CREATIVE_COMMONS_VERSIONS = {
    "-4.0": " 4",
    "-3.0": " 3",
    "-2.5": r" 2\.5",
    "-2.0": " 2",
    "": "",
}
_NAMED_LICENSES += [
    (
        f"CC-{elements}{version}",
        category,
        f"{_CC_BY}{elements_pattern}{version_pattern}",
    )
    for elements, category, elements_pattern in _CREATIVE_COMMONS
    for version, version_pattern in _CREATIVE_COMMONS_VERSIONS.items()
]

# GNU licences, which may be followed by an "or later" clause.
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_AS_PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"
_GNU_LICENSES = {
    "AGPL-3.0": f"{_AGPL}{_AS_PUBLISHED} 3",
    "LGPL-3.0": f"{_LGPL}{_AS_PUBLISHED} 3",
    "LGPL-2.1": rf"{_LGPL}{_AS_PUBLISHED} 2\.1",
    "LGPL-2.0": f"{_LGPL}{_AS_PUBLISHED} 2",
    "GPL-3.0": f"{_GPL}{_AS_PUBLISHED} 3",
    "GPL-2.0": f"{_GPL}{_AS_PUBLISHED} 2",
}
_NAMED_LICENSES += [
    ("AGPL", "copyleft", _AGPL),
    ("LGPL", "copyleft", _LGPL),
    ("GPL", "copyleft", _GPL),
]

# Patterns keyed by sentence id. If two match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    **{
        f"under_{name}": f"{_LICENSED_UNDER} {pattern}{_VERSION_BOUNDARY}"
        for name, pattern in _GNU_LICENSES.items()
    },
    **{
        f"under_{name}": f"{_LICENSED_UNDER} {pattern}"
        for name, _, pattern in _NAMED_LICENSES
    },
    "or_later": r"or (?:at your option )?(?:any later version|later)",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "mit_no_advertising": r"except as contained in this notice the name",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear",
    "bsd_permission": r"redistribution and use in source and binary forms with or without"
    r" modification are permitted",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_no_endorsement": r"be used to endorse or promote products derived from this software",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?<!\bnot )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "rights_reserved": r"all rights reserved",
}

# Rules are applied in order and consume the sentences they match, so longer rules come first.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_no_endorsement?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_no_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenseRule(
        "X11",
        "permissive",
        "mit_permission mit_notice unknown? unknown? mit_no_advertising",
    ),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice"),
    LicenseRule("ISC", "permissive", "isc_permission isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_permission"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"under_{name} or_later")
        for name in _GNU_LICENSES
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", f"under_{name}")
        for name in _GNU_LICENSES
    ),
    *(
        LicenseRule(name, category, f"under_{name}")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense_release"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
]

# A document is assigned its first matching category. Grants are ordered from most to least
# restrictive and take precedence over "all rights reserved", which heads many open-source licences.
CATEGORIES = [
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
]

# Keywords that identify a sentence as legal text. Every known sentence contains at least one.
LEGAL_TERMS_PATTERN = (
    r"licen[cs]|permi[st]|redistribut|warrant|liab(?:le|ility)|advertising|endorse"
    r"|rights\W+reserved|public\W+domain|later\W+version|this\W+notice|governed\W+by|subject\W+to"
    r"|(?:released|distributed|published|available|provided|offered|modify\W+it)\W+under"
)
