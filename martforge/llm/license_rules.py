"""Signature rules of software and content licences.

A rule is a label, a colon and a regular expression over lower-case words with one
space between them. The word marked with ``*`` must occur in every match; it decides
whether a rule is tried on a text. Rules stand in order of priority, in three classes:
notices that name a licence and its version or terms, names alone, and bare mentions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_VERSION = {"<v>": r"(?: ?,? ?(?:version|v|ver) ?| )"}

NOTICES = """
agpl-3.0-or-later: gnu *affero general public license<v>3(?: 0)?(?: of the license)? or (?:\\S+ ){0,4}later(?: version)?
agpl-3.0: gnu *affero general public license<v>3(?: 0)?
agpl-1.0: *affero general public license<v>1(?: 0)?
lgpl-3.0-or-later: gnu *lesser general public license<v>3(?: 0)?(?: of the license)? or (?:\\S+ ){0,4}later(?: version)?
lgpl-3.0: gnu *lesser general public license<v>3(?: 0)?
lgpl-2.1-or-later: gnu *lesser general public license<v>2 1(?: of the license)? or (?:\\S+ ){0,4}later(?: version)?
lgpl-2.1: gnu *lesser general public license<v>2 1
lgpl-2.0-or-later: gnu *library general public license<v>2(?: 0)?(?: of the license)? or (?:\\S+ ){0,4}later(?: version)?
lgpl-2.0: gnu *library general public license<v>2(?: 0)?
gpl-3.0-or-later: gnu *general public license<v>3(?: 0)?(?: of the license)? or (?:\\S+ ){0,4}later(?: version)?
gpl-3.0: gnu *general public license<v>3(?: 0)?
gpl-2.0-or-later: gnu *general public license<v>2(?: 0)?(?: of the license)? or (?:\\S+ ){0,4}later(?: version)?
gpl-2.0-classpath: gnu *general public license<v>2(?: 0)? with (?:the )?classpath exception
gpl-2.0: gnu *general public license<v>2(?: 0)?
gpl-1.0: gnu *general public license<v>1(?: 0)?
gpl: gnu *general public license as published by the free software foundation
gpl: distributed in the hope that it will be useful but *without any warranty
gfdl-1.3: gnu free *documentation license<v>1 3
gfdl-1.2: gnu free *documentation license<v>1 2
gfdl-1.1: gnu free *documentation license<v>1 1
apache-2.0: licensed under the *apache license<v>2 0
apache-2.0: *apache license<v>2(?: 0)?
apache-1.1: *apache (?:software )?license<v>1 1
apache-1.0: *apache (?:software )?license<v>1 0
apache-2.0: *unless required by applicable law or agreed to in writing software distributed under the license
mit: *permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit: the above copyright notice and this permission notice shall be included in all copies or *substantial portions of the software
isc: *permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd: *permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
ntp: *permission to use copy modify and distribute this software and its documentation for any purpose with or without fee
bsd-4-clause: all *advertising materials mentioning features or use of this software must display
bsd-3-clause: neither the name of (?:\\S+ ){1,12}nor the names of its contributors may be used to *endorse
bsd-2-clause: *redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: (?:3|three) clause *bsd(?: license)?
bsd-2-clause: (?:2|two) clause *bsd(?: license)?
bsd-4-clause: (?:4|four) clause *bsd(?: license)?
bsd-3-clause: *bsd 3 clause(?: license)?
bsd-2-clause: *bsd 2 clause(?: license)?
bsd-4-clause: *bsd 4 clause(?: license)?
bsd-3-clause: (?:new|revised|modified) *bsd license
bsd-2-clause: (?:simplified|freebsd) *bsd license
bsd-4-clause: (?:original|old) *bsd license
mpl-2.0: *mozilla public license<v>2(?: 0)?
mpl-1.1: *mozilla public license<v>1 1
mpl-1.0: *mozilla public license<v>1 0
mpl-2.0: subject to the terms of the *mozilla public license
epl-2.0: *eclipse public license<v>2(?: 0)?
epl-1.0: *eclipse public license<v>1 0
edl-1.0: *eclipse distribution license<v>1 0
cpl-1.0: *common public license<v>1 0
cddl-1.1: common development and *distribution license<v>1 1
cddl-1.0: common development and *distribution license<v>1 0
eupl-1.2: european union public *licence<v>1 2
eupl-1.1: european union public *licence<v>1 1
osl-3.0: open software *license<v>3 0
afl-3.0: *academic free license<v>3 0
afl-2.1: *academic free license<v>2 1
artistic-2.0: *artistic license<v>2 0
artistic-1.0: *artistic license<v>1 0
bsl-1.0: *boost software license<v>1 0
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and *accompanying documentation
busl-1.1: *business source license<v>1 1
sspl-1.0: server side *public license<v>1
elastic-2.0: *elastic license<v>2(?: 0)?
zlib: this notice may not be removed or altered from any source *distribution
zlib: the origin of this software must not be *misrepresented
unlicense: this is free and *unencumbered software released into the public domain
wtfpl: do what the fuck you want to *public license
ofl-1.1: sil open *font license<v>1 1
ofl-1.0: sil open *font license<v>1 0
ms-pl: microsoft *public license
ms-rl: microsoft *reciprocal license
python-2.0: *python software foundation license<v>2
psf: *python software foundation license
php-3.01: *php license<v>3 01
php-3.0: *php license<v>3 0
ruby: *ruby license
openssl: *openssl license
openssl: this product includes software developed by the *openssl project
lppl-1.3c: *latex project public license<v>1 3c
lppl: *latex project public license
qpl-1.0: q *public license<v>1 0
zpl-2.1: *zope public license<v>2 1
zpl-2.0: *zope public license<v>2 0
ecl-2.0: *educational community license<v>2 0
upl-1.0: universal *permissive license<v>1 0
ncsa: university of illinois *ncsa open source license
postgresql: *postgresql license
w3c: *w3c software notice and license
unicode: *unicode license agreement
ipl-1.0: *ibm public license<v>1 0
spl-1.0: *sun public license<v>1 0
apsl-2.0: *apple public source license<v>2 0
ngpl: *nethack general public license
vim: *vim license
cecill-2.1: *cecill free software license agreement<v>2 1
cecill-b: *cecill b
cecill-c: *cecill c
mulan-psl-2.0: *mulan permissive software license<v>2
odbl-1.0: open data commons open *database license
odc-by-1.0: open data commons *attribution license
pddl-1.0: public domain *dedication and license
cdla-permissive-2.0: community data license agreement *permissive<v>2 0
cdla-permissive-1.0: community data license agreement *permissive<v>1 0
cdla-sharing-1.0: community data license agreement *sharing<v>1 0
ogl-3.0: open *government licence<v>3 0
ogl-2.0: open *government licence<v>2 0
cc-by-nc-nd-4.0: cc by nc *nd 4 0
cc-by-nc-nd-3.0: cc by nc *nd 3 0
cc-by-nc-sa-4.0: cc by nc *sa 4 0
cc-by-nc-sa-3.0: cc by nc *sa 3 0
cc-by-nc-sa-2.5: cc by nc *sa 2 5
cc-by-nc-sa-2.0: cc by nc *sa 2 0
cc-by-nc-4.0: cc by *nc 4 0
cc-by-nc-3.0: cc by *nc 3 0
cc-by-nc-2.0: cc by *nc 2 0
cc-by-nd-4.0: cc by *nd 4 0
cc-by-nd-3.0: cc by *nd 3 0
cc-by-sa-4.0: cc by *sa 4 0
cc-by-sa-3.0: cc by *sa 3 0
cc-by-sa-2.5: cc by *sa 2 5
cc-by-sa-2.0: cc by *sa 2 0
cc-by-4.0: *cc by 4 0
cc-by-3.0: *cc by 3 0
cc-by-2.5: *cc by 2 5
cc-by-2.0: *cc by 2 0
cc0-1.0: *cc0 1 0(?: universal)?
cc-by-nc-nd-4.0: creative *commons attribution non ?commercial no ?deriv(?:ative)?s 4 0
cc-by-nc-nd-3.0: creative *commons attribution non ?commercial no ?deriv(?:ative)?s 3 0
cc-by-nc-sa-4.0: creative *commons attribution non ?commercial share ?alike 4 0
cc-by-nc-sa-3.0: creative *commons attribution non ?commercial share ?alike 3 0
cc-by-nc-4.0: creative *commons attribution non ?commercial 4 0
cc-by-nc-3.0: creative *commons attribution non ?commercial 3 0
cc-by-nd-4.0: creative *commons attribution no ?deriv(?:ative)?s 4 0
cc-by-nd-3.0: creative *commons attribution no ?deriv(?:ative)?s 3 0
cc-by-sa-4.0: creative *commons attribution share ?alike 4 0
cc-by-sa-3.0: creative *commons attribution share ?alike 3 0
cc-by-4.0: creative *commons attribution 4 0
cc-by-3.0: creative *commons attribution 3 0
cc-by-nc-nd-4.0: *creativecommons org licenses by nc nd 4 0
cc-by-nc-sa-4.0: *creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0: *creativecommons org licenses by nc sa 3 0
cc-by-nc-4.0: *creativecommons org licenses by nc 4 0
cc-by-nd-4.0: *creativecommons org licenses by nd 4 0
cc-by-sa-4.0: *creativecommons org licenses by sa 4 0
cc-by-sa-3.0: *creativecommons org licenses by sa 3 0
cc-by-4.0: *creativecommons org licenses by 4 0
cc-by-3.0: *creativecommons org licenses by 3 0
cc0-1.0: *creativecommons org publicdomain zero 1 0
apache-2.0: *spdx license identifier apache 2 0
mit: *spdx license identifier mit
gpl-2.0: *spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later: *spdx license identifier gpl 2 0 or later
gpl-3.0: *spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later: *spdx license identifier gpl 3 0 or later
lgpl-2.1: *spdx license identifier lgpl 2 1(?: only)?
lgpl-3.0: *spdx license identifier lgpl 3 0(?: only)?
agpl-3.0: *spdx license identifier agpl 3 0(?: only)?
bsd-3-clause: *spdx license identifier bsd 3 clause
bsd-2-clause: *spdx license identifier bsd 2 clause
mpl-2.0: *spdx license identifier mpl 2 0
isc: *spdx license identifier isc
"""

NAMES = """
agpl: gnu *affero general public license
agpl-3.0: *agpl ?(?:v ?)?3(?: 0)?
lgpl: gnu *lesser general public license
lgpl: gnu *library general public license
lgpl-3.0: *lgpl (?:v ?)?3(?: 0)?
lgpl-2.1: *lgpl (?:v ?)?2 1
gpl-3.0: *gpl (?:v ?)?3(?: 0)?
gpl-3.0: *gplv3
gpl-2.0: *gpl (?:v ?)?2(?: 0)?
gpl-2.0: *gplv2
lgpl-3.0: *lgplv3
agpl-3.0: *agplv3
gpl: gnu *general public license
gfdl: gnu free *documentation license
apache: *apache (?:software )?license
mit: *mit (?:x11 )?license
mit: x11 *license
isc: *isc license
bsd: *bsd license
mpl: *mozilla public license
epl: *eclipse public license
cddl: common development and *distribution license
artistic: *artistic license
bsl-1.0: *boost software license
busl: *business source license
zlib: *zlib license
ofl: open *font license
eupl: *eupl
wtfpl: *wtfpl
unlicense: the *unlicense
odbl: open *database license
ogl: open *government licence
cc-by-nc-nd: cc by nc *nd
cc-by-nc-sa: cc by nc *sa
cc-by-nc: cc by *nc
cc-by-nd: cc by *nd
cc-by-sa: cc by *sa
cc-by: *cc by
cc0: *cc0
cc-by-nc: creative *commons attribution non ?commercial
cc-by-sa: creative *commons attribution share ?alike
cc-by-nd: creative *commons attribution no ?deriv(?:ative)?s
cc-by: creative *commons attribution
"""

MENTIONS = """
creative-commons: creative *commons(?: license)?
public-domain: (?:released into|dedicated to|placed in) the public *domain
all-rights-reserved: all *rights reserved
proprietary: *proprietary and confidential
proprietary: unauthorized copying of this file via any *medium is strictly prohibited
gpl: *gpl
lgpl: *lgpl
agpl: *agpl
open-source: *open source license
free-software: free *software license
named-license: (?:licensed|released|distributed|available) under (?:the |a )?(?:terms of )?(?:the )?(?:\\S+ ){1,4}*license
"""


@dataclass(frozen=True)
class Rule:
    """A signature: ``rank`` is its place in the order, ``level`` its class from 1 to 3."""

    rank: int
    level: int
    label: str
    keyword: str
    pattern: str


def license_rules() -> list[Rule]:
    """All rules in order of priority."""
    rules = []
    for level, text in enumerate((NOTICES, NAMES, MENTIONS), 1):
        for line in text.strip().splitlines():
            label, pattern = line.split(": ", 1)
            keyword = re.search(r"\*([a-z]\w+)", pattern)[1]
            pattern = pattern.replace(f"*{keyword}", keyword, 1)
            for short, long in _VERSION.items():
                pattern = pattern.replace(short, long)
            rules.append(Rule(len(rules), level, label, keyword, f"(?<= )(?:{pattern})(?= )"))
    return rules
