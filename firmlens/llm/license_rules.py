"""Signatures of licenses: rules over a text's words in lower case, joined by single spaces.

``NAMES`` lists how each license is written, the specific versions before the general ones. Every name
gives three rules: a notice that grants the license, a tag such as an SPDX identifier, and a bare mention.
``CLAUSES`` are sentences that stand for themselves. A rule can only match where one of its key words
stands, so texts without any key word are never searched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_LICENSE = "license licence licensed licenced"

# label, words of which a match holds at least one, pattern. (v) stands for an optional "version" or "v".
NAMES = [
    ("agpl-3.0", "agpl agplv3 affero", r"(?:gnu )?(?:affero general public license|agpl)(v) 3(?: 0)?|agplv3"),
    ("agpl-1.0", "agpl affero", r"(?:affero general public license|agpl)(v) 1(?: 0)?"),
    ("agpl", "agpl affero", r"(?:gnu )?(?:affero general public license|affero gpl|agpl)"),
    ("lgpl-3.0", "lgpl lgplv3 lesser", r"(?:gnu )?(?:lesser general public license|lgpl)(v) 3(?: 0)?|lgplv3"),
    ("lgpl-2.1", "lgpl lgplv2 lesser", r"(?:gnu )?(?:lesser general public license|lgpl)(v) 2 1|lgplv2 1"),
    ("lgpl-2.0", "lgpl lgplv2 library", r"(?:gnu )?(?:library general public license|lgpl)(v) 2(?: 0)?|lgplv2"),
    ("lgpl", "lgpl lesser", r"(?:gnu )?(?:lesser general public license|lesser gpl|lgpl)"),
    ("gpl-3.0-or-later", "gpl gplv3 general", r"(?:gnu )?(?:general public license|gpl)(v) 3(?: 0)? or (?:at your option )?(?:any )?later(?: version)?"),
    ("gpl-2.0-or-later", "gpl gplv2 general", r"(?:gnu )?(?:general public license|gpl)(v) 2(?: 0)? or (?:any )?later(?: version)?"),
    ("gpl-3.0", "gpl gplv3 general", r"(?:gnu )?(?:general public license|gpl)(v) 3(?: 0)?|gplv3"),
    ("gpl-2.0", "gpl gplv2 general", r"(?:gnu )?(?:general public license|gpl)(v) 2(?: 0)?|gplv2"),
    ("gpl-1.0", "gpl general", r"(?:gnu )?(?:general public license|gpl)(v) 1(?: 0)?"),
    ("gpl", "gpl general gnu", r"gnu (?:general )?public license|general public license|gnu gpl|gpl"),
    ("gfdl-1.3", "gfdl documentation", r"(?:gnu free documentation license|gfdl)(v) 1 3"),
    ("gfdl-1.2", "gfdl documentation", r"(?:gnu free documentation license|gfdl)(v) 1 2"),
    ("gfdl", "gfdl documentation", r"gnu free documentation license|gfdl"),
    ("apache-2.0", "apache", r"apache (?:software )?(?:license|licence)(v) 2(?: 0)?|apache 2(?: 0)?|apache(v) 2 0"),
    ("apache-1.1", "apache", r"apache (?:software )?(?:license|licence)(v) 1 1|apache 1 1"),
    ("apache-1.0", "apache", r"apache (?:software )?(?:license|licence)(v) 1 0"),
    ("apache", "apache", r"apache (?:software )?(?:license|licence)"),
    ("mit-0", _LICENSE + " attribution", r"mit no attribution(?: license)?|mit 0 license"),
    ("mit", _LICENSE, r"(?:mit|expat|mit x11|x11 mit) (?:style )?(?:license|licence)"),
    ("x11", "x11", r"x11 (?:style )?license"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause(?: license)?|(?:4|four) clause bsd(?: license)?|original bsd license"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause(?: license)?|(?:3|three) clause bsd(?: license)?|(?:new|modified|revised) bsd license"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: license)?|(?:2|two) clause bsd(?: license)?|(?:simplified|freebsd) bsd license"),
    ("0bsd", "0bsd bsd", r"0bsd|zero clause bsd(?: license)?|bsd zero clause(?: license)?"),
    ("bsd", "bsd", r"bsd (?:style )?(?:license|licence)"),
    ("isc", "isc", r"isc (?:license|licence)"),
    ("mpl-2.0", "mozilla mpl", r"(?:mozilla public license|mpl)(v) 2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", r"(?:mozilla public license|mpl)(v) 1 1"),
    ("mpl-1.0", "mozilla mpl", r"(?:mozilla public license|mpl)(v) 1 0"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse epl", r"(?:eclipse public license|epl)(v) 2(?: 0)?"),
    ("epl-1.0", "eclipse epl", r"(?:eclipse public license|epl)(v) 1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("edl-1.0", "eclipse", r"eclipse distribution license(v)(?: 1 0)?"),
    ("eupl-1.2", "eupl european", r"(?:european union public licen[cs]e|eupl)(v) 1 2"),
    ("eupl-1.1", "eupl european", r"(?:european union public licen[cs]e|eupl)(v) 1 1"),
    ("eupl", "eupl european", r"european union public licen[cs]e|eupl"),
    ("cddl-1.1", "cddl", r"cddl(v) 1 1"),
    ("cddl-1.0", "cddl development", r"(?:common development and distribution license|cddl)(v) 1 0"),
    ("cddl", "cddl development", r"common development and distribution license|cddl"),
    ("cpl-1.0", "common", r"common public license(v)(?: 1 0)?"),
    ("cpal-1.0", "common cpal", r"common public attribution license(v)(?: 1 0)?|cpal 1 0"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd-4.0", "cc creative", r"(?:cc|creative commons) by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc creative", r"(?:cc|creative commons) by nc sa 4 0"),
    ("cc-by-nc-4.0", "cc creative", r"(?:cc|creative commons) by nc 4 0"),
    ("cc-by-nd-4.0", "cc creative", r"(?:cc|creative commons) by nd 4 0"),
    ("cc-by-sa-4.0", "cc creative", r"(?:cc|creative commons) by sa 4 0"),
    ("cc-by-4.0", "cc creative", r"(?:cc|creative commons) by 4 0"),
    ("cc-by-nc-nd-3.0", "cc creative", r"(?:cc|creative commons) by nc nd 3 0"),
    ("cc-by-nc-sa-3.0", "cc creative", r"(?:cc|creative commons) by nc sa 3 0"),
    ("cc-by-nc-3.0", "cc creative", r"(?:cc|creative commons) by nc 3 0"),
    ("cc-by-sa-3.0", "cc creative", r"(?:cc|creative commons) by sa 3 0"),
    ("cc-by-3.0", "cc creative", r"(?:cc|creative commons) by 3 0"),
    ("cc-by-nc-nd", "cc creative", r"(?:cc|creative commons) by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "cc creative", r"(?:cc|creative commons) by nc sa|creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "cc creative", r"(?:cc|creative commons) by nc|creative commons attribution non ?commercial"),
    ("cc-by-nd", "cc creative", r"(?:cc|creative commons) by nd|creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "cc creative", r"(?:cc|creative commons) by sa|creative commons attribution share ?alike"),
    ("cc-by", "cc creative", r"(?:cc|creative commons) by|creative commons attribution"),
    ("creative-commons", "creative", r"creative commons(?: (?:license|licence))?"),
    ("unlicense", "unlicense unlicensed", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("libpng", "libpng", r"libpng license"),
    ("bsl-1.0", "boost", r"boost software license(v)(?: 1 0)?"),
    ("busl-1.1", "business", r"business source license(v)(?: 1 1)?"),
    ("sspl-1.0", "sspl server", r"server side public license(v)(?: 1)?|sspl(?: 1 0)?"),
    ("elastic-2.0", "elastic", r"elastic license(v)(?: 2(?: 0)?)?"),
    ("artistic-2.0", "artistic", r"artistic license(v) 2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic license(v)(?: 1(?: 0)?)?"),
    ("python-2.0", "python psf", r"python software foundation license(v)(?: 2)?|psf license|python license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("php-3.01", "php", r"php license(v)(?: 3 01)?"),
    ("ruby", "ruby", r"ruby license"),
    ("perl", "perl", r"same terms as perl(?: itself)?"),
    ("ofl-1.1", "ofl font", r"(?:sil )?open font license(v)(?: 1 1)?|ofl 1 1"),
    ("odbl-1.0", "odbl database", r"open (?:data commons open )?database license(v)(?: 1 0)?|odbl(?: 1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution license(v)(?: 1 0)?|odc by"),
    ("pddl-1.0", "pddl domain", r"public domain dedication and license|pddl"),
    ("osl-3.0", "osl open", r"open software license(v)(?: 3 0)?|osl 3 0"),
    ("afl-3.0", "academic", r"academic free license(v)(?: 3 0)?"),
    ("ecl-2.0", "educational", r"educational community license(v)(?: 2 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "ncsa illinois", r"(?:university of illinois )?ncsa(?: open source)? license"),
    ("openssl", "openssl", r"openssl license"),
    ("qpl-1.0", "qpl public", r"q public license(v)(?: 1 0)?"),
    ("sleepycat", "sleepycat", r"sleepycat license"),
    ("w3c", "w3c", r"w3c (?:software )?(?:notice and )?license"),
    ("upl-1.0", "universal", r"universal permissive license(v)(?: 1 0)?"),
    ("mulan-psl-2.0", "mulan", r"mulan (?:psl|permissive software license)(v)(?: 2(?: 0)?)?"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: license)?"),
    ("openrail", "openrail", r"(?:creative ml |bigscience )?openrail(?: m)?(?: license)?"),
    ("llama-community", "llama", r"llama(?: [23])? community license"),
    ("json", "json", r"json license"),
    ("beerware", "beerware", r"beerware(?: license)?"),
]

# label, words of which a match holds at least one, pattern, confidence.
CLAUSES = [
    ("reserved", "rights", r"all rights reserved", 0.9),
    ("some-rights-reserved", "rights", r"some rights reserved", 0.8),
    ("no-rights-reserved", "rights", r"no rights reserved", 0.8),
    ("copyright", "copyright", r"copyright (?:c |by )?(?:19|20)[0-9]{2}", 0.7),
    ("public-domain", "domain", r"(?:in|into|to) the public domain|dedicated to the public domain", 0.8),
    ("permissive-grant", "permission", r"permission is hereby granted free of charge to any person", 0.95),
    ("permissive-grant", "permission", r"permission to use copy modify and (?:or )?distribute this software", 0.95),
    ("redistribution-clause", "redistribution", r"redistribution and use in source and binary forms", 0.95),
    ("warranty-disclaimer", "warranty warranties", r"without warranties or conditions of any kind|without warranty of any kind", 0.7),
    ("copyleft-notice", "redistribute", r"free software you can redistribute it and or modify it under", 0.9),
    ("reproduction-forbidden", "reproduced", r"no part of this [a-z]+ may be reproduced", 0.9),
    ("proprietary", "proprietary", r"proprietary and confidential|proprietary license", 0.8),
    ("non-commercial", "commercial noncommercial", r"(?:for )?non ?commercial use only", 0.8),
    ("terms-of-use", "terms", r"subject to the terms of use", 0.5),
]

_GRANT = (r"(?:licensed|licenced|released|distributed|available|published|provided|made available|covered|"
          r"redistribut(?:e|ed)|used|shared)(?: to you)? (?:under|by)(?: the)?(?: terms of)?(?: the)?(?: a)? ")
_TAG = r"(?:spdx license identifier|license|licence) "
# Pattern before a name, and how sure a match is. Earlier forms have priority.
FORMS = [(_GRANT, 1.0), (_TAG, 0.9), ("", 0.6)]

# No match is longer than this, in words.
LONGEST = 40


@dataclass(frozen=True)
class Rule:
    """``priority`` counts from 0, the strongest."""
    label: str
    keys: frozenset[str]
    pattern: re.Pattern
    confidence: float
    priority: int


def _compiled(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])")


def rules() -> list[Rule]:
    """All rules by priority: notices, tags, clauses, then bare mentions."""
    found = [(confidence, label, keys, f"{before}(?:{name.replace('(v)', '(?: version| v)?')})")
             for before, confidence in FORMS for label, keys, name in NAMES]
    found += [(confidence, label, keys, pattern) for label, keys, pattern, confidence in CLAUSES]
    found.sort(key=lambda rule: -rule[0])
    return [Rule(label, frozenset(keys.split()), _compiled(pattern), confidence, priority)
            for priority, (confidence, label, keys, pattern) in enumerate(found)]
