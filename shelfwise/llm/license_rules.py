"""License detection rules, ordered from strongest to weakest evidence.

Each line has a label, the keywords a text must contain for the rule to be evaluated, and a regex.
Patterns match whole words in text normalized to lowercase words separated by single spaces, so
``Apache-2.0`` becomes ``apache 2 0``. ``<L>`` matches "license" or "licence", and ``<V>`` matches
an optional "version" or "v". Quoted wording comes from the licenses' own public texts.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. If matches overlap, the lower ``priority`` wins; no label means no license."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


# These patterns overlap the license name that follows them, which suppresses its match.
_NEGATION_RULES = """
- | not under | not (?:licen[sc]ed|released|distributed|available) under (?:the |an? |any )?[^ ]+
- | not terms | not (?:licen[sc]ed|released|distributed) under the terms of (?:the )?[^ ]+
- | not covered | not covered by (?:the |an? )?[^ ]+
- | longer under | no longer (?:licen[sc]ed|released|distributed|available) under (?:the )?[^ ]+
- | incompatible | incompatible with (?:the )?[^ ]+
- | not compatible | not compatible with (?:the )?[^ ]+
- | not domain | not (?:yet )?(?:released )?in(?:to)? the public domain
"""

_SPDX_RULES = """
0bsd | spdx | spdx license identifier 0bsd
agpl-3 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
apache-2 | spdx | spdx license identifier apache 2 0
artistic-2 | spdx | spdx license identifier artistic 2 0
boost-1 | spdx | spdx license identifier bsl 1 0
bsd-2-clause | spdx | spdx license identifier bsd 2 clause(?: patent| views)?
bsd-3-clause | spdx | spdx license identifier bsd 3 clause(?: clear)?
bsd-4-clause | spdx | spdx license identifier bsd 4 clause(?: uc)?
busl-1.1 | spdx | spdx license identifier busl 1 1
cc0 | spdx | spdx license identifier cc0 1 0
cddl | spdx | spdx license identifier cddl 1 [01]
epl-1 | spdx | spdx license identifier epl 1 0
epl-2 | spdx | spdx license identifier epl 2 0
eupl | spdx | spdx license identifier eupl 1 [012]
gfdl | spdx | spdx license identifier gfdl 1 [123](?: only| or later)?
gpl-2 | spdx | spdx license identifier gpl 2 0(?: only| or later)?
gpl-3 | spdx | spdx license identifier gpl 3 0(?: only| or later)?
isc | spdx | spdx license identifier isc
lgpl-2 | spdx | spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
mpl-2 | spdx | spdx license identifier mpl 2 0
ofl | spdx | spdx license identifier ofl 1 [01]
postgresql | spdx | spdx license identifier postgresql
unlicense | spdx | spdx license identifier unlicense
zlib | spdx | spdx license identifier zlib
"""

_LICENSE_TEXT_RULES = """
agpl-3 | affero | gnu affero general public <L> as published by(?: [^ ]+){4,5} version 3
agpl-3 | affero | gnu affero general public <L> is a free copyleft <L>
apache-1.1 | apache | this product includes software developed by the apache software foundation
apache-2 | apache | licensed to the apache software foundation asf under one or more contributor
apache-2 | reproduction | terms and conditions for use reproduction and distribution 1 definitions
artistic-1 | semblance | copyright holder maintains some semblance of artistic control
artistic-2 | artistic | copyright holder maintains some artistic control over the development
beerware | beer | you think this stuff is worth it you can buy (?:me|us) a beer in return
blue-oak | everyone | gives everyone as much permission to work with this software as possible
boost-1 | organization | free of charge to any person or organization obtaining a copy
bsd | redistribution | redistribution and use in source and binary forms with or without
bsd-3-clause | endorse | neither the name of(?: [^ ]+){1,20} may be used to endorse or promote
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
bsd-3-clause-clear | patent | no express or implied licenses to any party s patent rights
busl-1.1 | licensor | the licensor may make an additional use grant above permitting limited
cc0 | waived | has waived all copyright and related or neighbou?ring rights
cc0 | dedicated | has dedicated the work to the public domain by waiving all
commons-clause | sell | the <L> does not grant to you the right to sell the software
elastic-2 | hosted | may not provide the software to third parties as a hosted or managed service
epl | eclipse | the accompanying program is provided under the terms of this eclipse public <L>
eupl | subsequent | they will be approved by the european commission subsequent versions
gfdl | invariant | with no invariant sections(?: with)? no front cover texts and(?: with)? no back
gpl-2 | gnu | gnu general public <L> as published by(?: [^ ]+){4,5} version 2
gpl-2 | gnu | gnu general public <L> is intended to guarantee your freedom to share and change
gpl-3 | gnu | gnu general public <L> as published by(?: [^ ]+){4,5} version 3
gpl-3 | copyleft | gnu general public <L> is a free copyleft <L> for software
hpnd | permission | permission to use copy modify and distribute this software and its
isc | fee | for any purpose with or without fee is hereby granted provided that the above copyright
0bsd | fee | for any purpose with or without fee is hereby granted the software is provided as is
json | evil | the software shall be used for good not evil
lgpl-2 | gnu | gnu library general public <L> as published by(?: [^ ]+){4,5} version 2
lgpl-2.1 | lesser | gnu lesser general public <L> as published by(?: [^ ]+){4,5} version 2 1
lgpl-3 | lesser | gnu lesser general public <L> as published by(?: [^ ]+){4,5} version 3
lppl | lppl | this work has the lppl maintenance status
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
mpl-1.1 | mozilla | contents of this file are subject to the mozilla public <L> version 1 1
mpl-2 | mpl | if a copy of the mpl was not distributed with this file
ms-pl | governs | this <L> governs use of the accompanying software if you use the software
ncsa | deal | to deal with the software without restriction including without limitation
ofl | font | neither the font software nor any of its individual components
openssl | openssl | this product includes software developed by the openssl project
postgresql | fee | without fee and without a written agreement is hereby granted
proprietary | unauthorized | unauthorized copying of this file via any medium is strictly prohibited
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
all-rights-reserved | reproduced | no part of this (?:book|publication|work) may be reproduced
psf | psf | this <L> agreement is between the python software foundation psf
public-domain | disclaims | disclaims copyright to this source code
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | want | do what the [^ ]+(?: [^ ]+)? you want to public <L>
zlib | misrepresented | the origin of this software must not be misrepresented
fsf-all-permissive | royalty | are permitted in any medium without royalty provided the copyright
"""

_URL_RULES = """
agpl-3 | gnu | gnu org licenses agpl(?: 3 0)?
apache-1.1 | apache | apache org licenses license 1 1
apache-2 | apache | apache org licenses license 2 0
apache-2 | opensource | opensource org licenses? apache 2 0
artistic-2 | perlfoundation | perlfoundation org artistic license 2 ?0
blue-oak | blueoakcouncil | blueoakcouncil org license 1 0 0
boost-1 | boost | boost org license 1 0
bsd-2-clause | opensource | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses? bsd 3 clause
cc-by | creativecommons | creativecommons org licenses by
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nc-nd | creativecommons | creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc0 | creativecommons | creativecommons org publicdomain zero
cecill | cecill | cecill info licences
epl-1 | eclipse | eclipse org legal epl v10
epl-2 | eclipse | eclipse org legal epl (?:2 0|v20)
gfdl | gnu | gnu org (?:licenses|copyleft) fdl
gpl | gnu | gnu org (?:licenses|copyleft) gpl
gpl-2 | gnu | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3 | gnu | gnu org licenses gpl 3 0
isc | opensource | opensource org licenses? isc
lgpl | gnu | gnu org (?:licenses lgpl|copyleft lesser)
lgpl-2.1 | gnu | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3 | gnu | gnu org licenses lgpl 3 0
lppl | latex | latex project org lppl
mit | opensource | opensource org licenses? mit(?: license)?
mit | mit org | mit license org
mpl-1.1 | mozilla | mozilla org mpl (?:mpl )?1 1
mpl-2 | mozilla | mozilla org (?:en us )?mpl 2 0
odbl | opendatacommons | opendatacommons org licenses odbl
odc-by | opendatacommons | opendatacommons org licenses by
ofl | sil | scripts sil org ofl
ogl-uk | nationalarchives | nationalarchives gov uk doc open government licence
pddl | opendatacommons | opendatacommons org licenses pddl
public-domain | creativecommons | creativecommons org publicdomain mark
unlicense | unlicense | unlicense org
wtfpl | wtfpl | wtfpl net
"""

_FULL_NAME_RULES = """
0bsd | bsd | (?:zero clause bsd|bsd zero clause)(?: <L>)?
afl | academic | academic free <L>(?: <V>[123] [012])?
agpl-3 | affero | (?:gnu )?affero (?:general public <L>|gpl)(?: agpl)? <V>3
agpl-3 | agpl | (?:gnu )?agpl <V>3
agpl-3 | agplv3 | agplv3
apache-1.1 | apache | apache (?:software )?<L> <V>1 1
apache-2 | apache | apache (?:software |public )?<L> <V>2
apache-2 | apache | apache <V>2(?: 0)? licen[sc]ed?
apache-2 | apache | under (?:the )?apache <V>2
apsl | apple | apple public source <L>
artistic-1 | artistic | artistic <L> <V>1 0
artistic-2 | artistic | artistic <L> <V>2 0
blue-oak | oak | blue oak model <L>
boost-1 | boost | boost software <L>
bsd-2-clause | bsd | (?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd)(?: <L>)?
bsd-2-clause | freebsd | freebsd <L>
bsd-3-clause | bsd | (?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: <L>)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd <L>
bsd-3-clause-clear | bsd | (?:clear bsd|bsd 3 clause clear) <L>
bsd-4-clause | bsd | (?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd) <L>
busl-1.1 | business | business source <L>
cc-by | cc | cc by [1-4] [05]
cc-by | commons | creative commons attribution
cc-by | namensnennung | creative commons namensnennung
cc-by | commons | creative commons (?:atribución|reconocimiento|paternité|attribuzione)
cc-by-nc | cc nc | cc by nc
cc-by-nc | attribution | (?:creative commons )?attribution non ?commercial
cc-by-nc | namensnennung | (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nc | commerciale | (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nc | atribución | (?:creative commons )?atribución no ?comercial
cc-by-nc-nd | cc nd | cc by nc nd
cc-by-nc-nd | attribution | (?:creative commons )?attribution non ?commercial no ?deriv[a-z]*
cc-by-nc-sa | cc sa | cc by nc sa
cc-by-nc-sa | attribution | (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nd | cc nd | cc by nd
cc-by-nd | attribution | (?:creative commons )?attribution no ?deriv[a-z]*
cc-by-nd | namensnennung | (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa | cc sa | cc by sa
cc-by-sa | attribution | (?:creative commons )?attribution share ?alike
cc-by-sa | weitergabe | (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa | partage | (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-sa | atribución | (?:creative commons )?atribución compartir ?igual
cc0 | cc0 | cc0 (?:1 0|<L>|universal)(?: universal)?(?: public domain dedication)?
cc0 | commons | creative commons (?:zero|cc0)
cddl | distribution | common development and distribution <L>
cdla-permissive | permissive | (?:community data <L> agreement|cdla) permissive
cdla-sharing | sharing | (?:community data <L> agreement|cdla) sharing
cecill | cecill | (?:cecill(?: [bc])? <L>|licence cecill)
cpal | attribution | common public attribution <L>
cpl | common | common public <L>
ecl-2 | educational | educational community <L> <V>2
elastic-2 | elastic | elastic <L> <V>2
epl-1 | eclipse | eclipse public <L>(?: epl)? <V>1
epl-2 | eclipse | eclipse public <L>(?: epl)? <V>2
etalab | ouverte | licence ouverte (?:open licence|etalab|<V>[12] 0)
eupl | european | european union public <L>
free-art | art | (?:free art <L>|licence art libre)
gfdl | documentation | (?:gnu )?free documentation <L>
gpl-1 | gnu | gnu general public <L> <V>1
gpl-2 | general | (?:gnu )?general public <L>(?: gpl)? <V>2
gpl-2 | gnu | version 2 of the gnu general public <L>
gpl-2 | gpl | (?:gnu )?gpl <V>2
gpl-2 | gplv2 | gplv2
gpl-3 | general | (?:gnu )?general public <L>(?: gpl)? <V>3
gpl-3 | gnu | version 3 of the gnu general public <L>
gpl-3 | gpl | (?:gnu )?gpl <V>3
gpl-3 | gplv3 | gplv3
hippocratic | hippocratic | hippocratic <L>
ipl | ibm | ibm public <L>
isc | isc | isc licen[sc]ed?
lgpl-2 | library | (?:gnu )?library general public <L>(?: <V>2)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public <L>(?: lgpl)? <V>2(?: 1)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl <V>2 1
lgpl-2.1 | lgplv2 | lgplv2 1
lgpl-3 | lesser | (?:gnu )?lesser general public <L>(?: lgpl)? <V>3
lgpl-3 | lgpl | (?:gnu )?lgpl <V>3
lgpl-3 | lgplv3 | lgplv3
lppl | latex | latex project public <L>
mit | mit under | under (?:the terms of )?(?:the |an? )?mit(?: x11| expat)? <L>
mit | mit license | the mit license mit
mit | expat | expat <L>
mit-0 | mit attribution | mit no attribution
mpl-1.1 | mozilla | mozilla public <L>(?: mpl)? <V>1 1
mpl-2 | mozilla | mozilla public <L>(?: mpl)? <V>2
mpl-2 | mpl | mpl <V>2 0
ms-pl | microsoft | microsoft (?:public|permissive) <L>
ms-rl | microsoft | microsoft reciprocal <L>
mulan-psl | mulan | mulan (?:permissive software <L>|psl v[12])
ncsa | ncsa | ncsa open source <L>
odbl | database | open database <L>
odc-by | commons | open data commons attribution <L>
ofl | font | (?:sil )?open font <L>
ogl-canada | canada | open government licence canada
ogl-uk | government | open government licence <V>[123] 0
open-publication | publication | open publication <L>
openrail | creativeml | creativeml open ?rail
osl | software | open software <L> <V>[123]
pddl | dedication | public domain dedication and <L>
polyform-noncommercial | polyform | polyform noncommercial
postgresql | postgresql | postgresql <L>
psf | python | python software foundation <L>
qpl | q public | q public <L>
sspl | server | server side public <L>
unicode | unicode | unicode (?:inc )?<L>(?: agreement| v3)
upl | universal | universal permissive <L>
w3c | w3c | w3c (?:software |document |and |notice )+<L>
zlib | zlib | zlib(?: libpng)? <L>
zpl | zope | zope public <L>
"""

_MENTION_RULES = """
agpl | affero | (?:gnu )?affero (?:general public <L>|gpl)
agpl | agpl | (?:gnu agpl|agpl licen[sc]ed?|under (?:the )?agpl)
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | réservés | tous droits réservés
all-rights-reserved | reservados | todos (?:los derechos|os direitos) reservados
all-rights-reserved | riservati | tutti i diritti (?:sono )?riservati
all-rights-reserved | voorbehouden | alle rechten voorbehouden
all-rights-reserved | zastrzeżone | wszelkie prawa zastrzeżone
apache | apache | apache (?:software )?licen[sc]ed?
artistic | artistic | (?:under the|perl) artistic <L>
artistic | perl | under the same terms as perl itself
beerware | beerware | beerware <L>
bsd | bsd | bsd(?: style| like)? licen[sc]ed?
cc-by | cc | (?:under (?:an? |the )?cc by|cc by licen[sc]ed?)
cddl | cddl | (?:cddl <L>|under (?:the )?cddl)
creative-commons | commons | (?:creative commons (?:<L>|lizenz)|licen(?:ce|cia) creative commons)
epl | eclipse | eclipse public <L>
eupl | eupl | (?:under the eupl|eupl <V>1 [012])
gfdl | gfdl | gfdl
gpl | general | (?:gnu )?general public <L>
gpl | gpl | (?:gnu gpl|gpl licen[sc]ed?|under (?:the )?gpl)
lgpl | lesser | (?:gnu )?lesser (?:general public <L>|gpl)
lgpl | lgpl | (?:gnu lgpl|lgpl licen[sc]ed?|under (?:the )?lgpl)
mit | mit license | (?:mit(?: style)? license|license mit)
mit | mit licence | (?:mit(?: style)? licence|licence mit)
mit | mit licensed | (?:mit licensed|licensed under (?:the )?mit)
mpl | mozilla | mozilla public <L>
non-commercial | only | for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only
odbl | odbl | odbl
public-domain | domain | (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain | gemeinfrei | ist gemeinfrei
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
"""

_RULE_TIERS = (
    (_NEGATION_RULES, 0.0),
    (_SPDX_RULES, 1.0),
    (_LICENSE_TEXT_RULES, 0.95),
    (_URL_RULES, 0.9),
    (_FULL_NAME_RULES, 0.85),
    (_MENTION_RULES, 0.6),
)


def _parse_rule(line: str, priority: int, confidence: float) -> LicenseRule:
    label, keywords, pattern = line.split(" | ")
    pattern = pattern.replace("<L>", "licen[sc]e").replace("<V>", "(?:version |v ?)?")
    return LicenseRule(
        label.strip("-") or None, tuple(keywords.split()), pattern, priority, confidence
    )


RULES = tuple(
    _parse_rule(line, priority, confidence)
    for priority, (lines, confidence) in enumerate(_RULE_TIERS)
    for line in lines.strip().splitlines()
)
