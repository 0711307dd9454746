"""What licence statements look like, as ordered regular expressions.

Rules are written for texts in which words of lower-case letters and digits are
separated by one space: "Apache-2.0" is ``apache 2 0`` there. Each rule begins
with a plain word, its keyword. Earlier rules come first where two match the
same words.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    strength: float  # 1: the text is under this licence; less: it may only speak of it
    pattern: str


# Sentences that stand in the licences themselves.
SENTENCES = """
mit: permission is hereby granted free of charge to any person obtaining a copy
isc: permission to use copy modify and or distribute this software for any purpose with or without fee
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: nor the names of its contributors may be used to endorse or promote products
apache-2.0: licensed under the apache licen[sc]e version 2 0 the licen[sc]e you may not use this file
gpl: you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
lgpl: you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[sc]e
agpl: you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e
mpl-2.0: this source code form is subject to the terms of the mozilla public licen[sc]e
unlicense: this is free and unencumbered software released into the public domain
zlib: altered source versions must be plainly marked as such and must not be misrepresented
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this licen[sc]e document
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1: the fonts and derivatives however cannot be released under any other type of licen[sc]e
epl: this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e
public-domain: released (?:in|to) the public domain
public-domain: dedicated to the public domain
public-domain: placed in the public domain
proprietary: all rights reserved under copyright
proprietary: unauthorized copying of this file via any medium is strictly prohibited copyright
"""

# Names of licences: the label, how texts name the licence in full, and the short name that
# is enough after "licensed under". The more specific names come first.
NAMES = """
apache-2.0 = apache licen[sc]e(?: version| v)? 2(?: 0)? = apache(?: version| v)? 2(?: 0)?
apache-1.1 = apache (?:software )?licen[sc]e(?: version| v)? 1 1 = apache 1 1
apache-1.0 = apache (?:software )?licen[sc]e(?: version| v)? 1 0 = apache 1 0
apache = apache (?:software )?licen[sc]e = apache
mit-0 = mit no attribution licen[sc]e = mit 0
mit = mit (?:expat )?licen[sc]e = mit
mit = expat licen[sc]e = expat
x11 = x11 licen[sc]e = x11
agpl-3.0 = affero general public licen[sc]e(?: version| v)? 3(?: 0)? = agpl ?v?(?:ersion )?3(?: 0)?
agpl = affero general public licen[sc]e = agpl
lgpl-2.0 = library general public licen[sc]e(?: version| v)? 2(?: 0)? = lgpl ?v?(?:ersion )?2(?: 0)?
lgpl-2.1 = lesser general public licen[sc]e(?: version| v)? 2 1 = lgpl ?v?(?:ersion )?2 1
lgpl-3.0 = lesser general public licen[sc]e(?: version| v)? 3(?: 0)? = lgpl ?v?(?:ersion )?3(?: 0)?
lgpl = lesser general public licen[sc]e = lgpl
gpl-1.0 = general public licen[sc]e(?: version| v)? 1(?: 0)? = gpl ?v?(?:ersion )?1(?: 0)?
gpl-2.0 = general public licen[sc]e(?: version| v)? 2(?: 0)? = gpl ?v?(?:ersion )?2(?: 0)?
gpl-3.0 = general public licen[sc]e(?: version| v)? 3(?: 0)? = gpl ?v?(?:ersion )?3(?: 0)?
gpl = general public licen[sc]e = gpl
gfdl-1.3 = free documentation licen[sc]e(?: version| v)? 1 3 = gfdl 1 3
gfdl-1.2 = free documentation licen[sc]e(?: version| v)? 1 2 = gfdl 1 2
gfdl = free documentation licen[sc]e = gfdl
bsd-4-clause = original bsd licen[sc]e = bsd 4 clause
bsd-3-clause = (?:new|modified|revised) bsd licen[sc]e = bsd 3 clause
bsd-2-clause = simplified bsd licen[sc]e = bsd 2 clause
bsd-2-clause = freebsd licen[sc]e = freebsd
0bsd = zero clause bsd licen[sc]e = 0bsd
bsd = bsd (?:style )?licen[sc]e = bsd
isc = isc licen[sc]e = isc
mpl-1.1 = mozilla public licen[sc]e(?: version| v)? 1 1 = mpl 1 1
mpl-2.0 = mozilla public licen[sc]e(?: version| v)? 2(?: 0)? = mpl 2(?: 0)?
mpl = mozilla public licen[sc]e = mpl
epl-1.0 = eclipse public licen[sc]e(?: version| v)? 1(?: 0)? = epl 1(?: 0)?
epl-2.0 = eclipse public licen[sc]e(?: version| v)? 2(?: 0)? = epl 2(?: 0)?
epl = eclipse public licen[sc]e = epl
cddl-1.0 = common development and distribution licen[sc]e(?: version| v)? 1(?: 0)? = cddl 1(?: 0)?
cddl = common development and distribution licen[sc]e = cddl
cpl-1.0 = common public licen[sc]e(?: version| v)? 1(?: 0)? = cpl 1(?: 0)?
eupl-1.2 = european union public licen[sc]e(?: version| v)? 1 2 = eupl 1 2
eupl = european union public licen[sc]e = eupl
artistic-2.0 = artistic licen[sc]e(?: version| v)? 2(?: 0)? = artistic 2(?: 0)?
artistic = artistic licen[sc]e = artistic
bsl-1.0 = boost software licen[sc]e = boost
busl-1.1 = business source licen[sc]e = busl
zlib = zlib licen[sc]e = zlib
libpng = libpng licen[sc]e = libpng
openssl = openssl licen[sc]e = openssl
php = php licen[sc]e = php
python-2.0 = python software foundation licen[sc]e = psf
postgresql = postgresql licen[sc]e = postgresql
ruby = ruby licen[sc]e = ruby
ofl-1.1 = open font licen[sc]e = ofl
odbl-1.0 = open database licen[sc]e = odbl
odc-by-1.0 = open data commons attribution licen[sc]e = odc by
ogl = open government licen[sc]e = ogl
ms-pl = microsoft public licen[sc]e = ms pl
ms-rl = microsoft reciprocal licen[sc]e = ms rl
sspl-1.0 = server side public licen[sc]e = sspl
elastic-2.0 = elastic licen[sc]e = elastic 2
unlicense = unlicense = unlicense
wtfpl = wtfpl licen[sc]e = wtfpl
cc0-1.0 = cc0 licen[sc]e = cc0(?: 1 0)?
"""

# Creative Commons licences are built from parts: their short and their long names.
CC_PARTS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")

GRANTS = ("released", "distributed", "available", "published", "provided")
UNDER = "under (?:the |a )?(?:terms of (?:the )?)?(?:gnu )?"


def creative_commons() -> list[tuple[str, str, str]]:
    """Label, full name and short name of each kind and version, and of each kind without a version."""
    names = []
    for kind, full in CC_PARTS.items():
        short = f"cc {kind.replace('-', ' ')}"
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            names.append((f"cc-{kind}-{version}", f"creative commons {full} (?:international |licen[sc]e |version )?{number}", f"{short} {number}"))
        names.append((f"cc-{kind}", f"creative commons {full}", short))
    return [*names, ("cc", "creative commons licen[sc]e", "creative commons")]


def all_rules() -> list[Rule]:
    """The rules in order: sentences of licences, tags, statements that a licence applies, and mere names."""
    sentences = [line.split(": ", 1) for line in SENTENCES.strip().splitlines()]
    names = [*(tuple(line.split(" = ")) for line in NAMES.strip().splitlines()), *creative_commons()]
    tags = {label: f"spdx licen[sc]e identifier {label.replace('-', ' ').replace('.', ' ')}" for label, _, _ in names}
    return [
        *(Rule(label, 1.0, pattern) for label, pattern in sentences),
        *(Rule(label, 1.0, pattern) for label, pattern in tags.items()),
        *(Rule(label, 0.9, f"licensed {UNDER}(?:{full}|{short}(?: licen[sc]e)?)") for label, full, short in names),
        *(Rule(label, 0.9, f"{grant} {UNDER}(?:{full}|{short} licen[sc]e)") for label, full, short in names for grant in GRANTS),
        *(Rule(label, 0.6, full) for label, full, _ in names if full[0] != "("),
        *(Rule(label, 0.6, f"{age} {full.partition(') ')[2]}") for label, full, _ in names if full[0] == "(" for age in full[3:].partition(")")[0].split("|")),
    ]
