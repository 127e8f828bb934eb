"""Signatures of licences: hand-written regexes over lower-case words with single spaces between them.

Each line is ``keyword | label | regex``.  A regex is only tried on texts that
hold its keyword, so every match must contain the keyword.  Levels are ordered from weak to strong: a licence's name, a
notice that grants or names it, a machine-readable tag, and a sentence of the
licence text itself.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Mentions of a licence by name.
NAMES = """
mit license | mit | mit license
apache license | apache | apache license
general public license | gpl | general public license
apache | apache-2.0 | apache license (version |v )?2( 0)?
apache | apache-1.1 | apache (software )?license (version |v )?1 1
apache | apache-1.0 | apache (software )?license (version |v )?1 0
expat | mit | expat licen[cs]e
x11 | x11 | (mit )?x11 (style )?licen[cs]e
bsd | bsd | (new |modified |simplified |revised )?bsd (style )?licen[cs]e
bsd | bsd-2-clause | (2|two) clause bsd( licen[cs]e)?
bsd | bsd-2-clause | bsd 2 clause( licen[cs]e)?
bsd | bsd-3-clause | (3|three) clause bsd( licen[cs]e)?
bsd | bsd-3-clause | bsd 3 clause( licen[cs]e)?
bsd | bsd-4-clause | ((4|four) clause bsd|bsd 4 clause|original bsd)( licen[cs]e)?
bsd | 0bsd | (zero clause bsd|bsd zero clause|0bsd)( licen[cs]e)?
gnu | gpl | gnu gpl
gpl | gpl-2.0 | gpl ?(v|version )?2( 0)?
gpl | gpl-3.0 | gpl ?(v|version )?3( 0)?
general public | gpl-1.0 | general public licen[cs]e (v|version )?1( 0)?
general public | gpl-2.0 | general public licen[cs]e (v|version )?2( 0)?
general public | gpl-3.0 | general public licen[cs]e (v|version )?3( 0)?
lesser general | lgpl | lesser general public licen[cs]e
library general | lgpl-2.0 | library general public licen[cs]e
lgpl | lgpl-2.1 | lgpl ?(v|version )?2 1
lgpl | lgpl-3.0 | lgpl ?(v|version )?3( 0)?
lesser general | lgpl-2.1 | lesser general public licen[cs]e (v|version )?2 1
lesser general | lgpl-3.0 | lesser general public licen[cs]e (v|version )?3( 0)?
affero | agpl | affero general public licen[cs]e
affero | agpl-3.0 | affero general public licen[cs]e (v|version )?3( 0)?
agpl | agpl-3.0 | agpl ?(v|version )?3( 0)?
free documentation | gfdl | (gnu )?free documentation licen[cs]e
free documentation | gfdl-1.2 | free documentation licen[cs]e (v|version )?1 2
free documentation | gfdl-1.3 | free documentation licen[cs]e (v|version )?1 3
mozilla | mpl | mozilla public licen[cs]e
mozilla | mpl-1.1 | mozilla public licen[cs]e (v |v|version )?1 1
mozilla | mpl-2.0 | mozilla public licen[cs]e (v |v|version )?2 0
mpl | mpl-2.0 | mpl ?(v|version )?2( 0)?
netscape | npl-1.1 | netscape public licen[cs]e
eclipse | epl | eclipse public licen[cs]e
eclipse | epl-1.0 | eclipse public licen[cs]e (v |v|version )?1( 0)?
eclipse | epl-2.0 | eclipse public licen[cs]e (v |v|version )?2( 0)?
eclipse | bsd-3-clause | eclipse distribution licen[cs]e
common public | cpl-1.0 | common public licen[cs]e
common development | cddl | common development and distribution licen[cs]e
cddl | cddl-1.0 | cddl (v|version )?1 0
cddl | cddl-1.1 | cddl (v|version )?1 1
ibm public | ipl-1.0 | ibm public licen[cs]e
european union | eupl | european union public licen[cs]e
eupl | eupl-1.2 | eupl (v|version )?1 2
cecill | cecill | cecill( free software)?( licen[cs]e)?( agreement)?
artistic | artistic | artistic licen[cs]e
artistic | artistic-1.0 | artistic licen[cs]e (v|version )?1( 0)?
artistic | artistic-2.0 | artistic licen[cs]e (v|version )?2( 0)?
boost | bsl-1.0 | boost software licen[cs]e
business source | busl-1.1 | business source licen[cs]e
server side public | sspl-1.0 | server side public licen[cs]e
elastic | elastic-2.0 | elastic licen[cs]e( (v|version )?2( 0)?)?
commons clause | commons-clause | commons clause( licen[cs]e)?( condition)?
polyform | polyform | polyform (noncommercial|small business|shield|strict|perimeter|internal use) licen[cs]e
isc | isc | isc licen[cs]e
zlib | zlib | zlib( libpng)? licen[cs]e
png | libpng | (lib)?png( reference library)? licen[cs]e
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
do what the | wtfpl | do what the [a-z]+ you want to public licen[cs]e
beerware | beerware | beerware( licen[cs]e)?
beer ware | beerware | beer ware( licen[cs]e)?
python software | psf-2.0 | python software foundation licen[cs]e
python | python-2.0 | python licen[cs]e (v|version )?2
php | php-3.01 | php licen[cs]e( (v|version )?3 01)?
ruby | ruby | ruby licen[cs]e
perl | artistic-or-gpl | same terms as perl( itself)?
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
ssleay | openssl | (original )?ssleay licen[cs]e
openldap | oldap | openldap public licen[cs]e
open font | ofl-1.1 | (sil )?open font licen[cs]e
ofl | ofl-1.1 | (sil )?ofl (v|version )?1 1
bitstream | bitstream-vera | bitstream vera( fonts)? licen[cs]e
w3c | w3c | w3c software( and document)?( notice and)? licen[cs]e
unicode | unicode | unicode( terms of use)? licen[cs]e( agreement)?
university of illinois | ncsa | university of illinois ncsa open source licen[cs]e
ncsa | ncsa | ncsa (open source )?licen[cs]e
academic free | afl | academic free licen[cs]e
open software | osl | open software licen[cs]e
educational community | ecl-2.0 | educational community licen[cs]e
microsoft public | ms-pl | microsoft public licen[cs]e
microsoft reciprocal | ms-rl | microsoft reciprocal licen[cs]e
apple public | apsl | apple public source licen[cs]e
sun public | spl-1.0 | sun public licen[cs]e
sleepycat | sleepycat | sleepycat( public)? licen[cs]e
vim | vim | vim licen[cs]e
zope | zpl | zope public licen[cs]e
public licen | qpl-1.0 | qt? public licen[cs]e
latex | lppl | latex project public licen[cs]e
mulan | mulanpsl | mulan( permissive software| psl)( licen[cs]e)?
blue oak | blueoak-1.0.0 | blue oak model licen[cs]e
upl | upl-1.0 | upl (v|version )?1 0
universal permissive | upl-1.0 | universal permissive licen[cs]e
public domain | public-domain | (in|into|to) the public domain
creative commons | cc | creative commons( [a-z]+){0,3} licen[cs]e
creative commons | cc-by | creative commons attribution( [0-9] [0-9])?( international| unported| generic)?
creative commons | cc-by-sa | creative commons attribution share ?alike
creative commons | cc-by-nd | creative commons attribution no ?deriv(ative)?s?
creative commons | cc-by-nc | creative commons attribution non ?commercial
creative commons | cc-by-nc-sa | creative commons attribution non ?commercial share ?alike
creative commons | cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(ative)?s?
creative commons | cc0-1.0 | creative commons (zero|cc0|0)
cc0 | cc0-1.0 | cc0( 1 0)?( universal)?
cc by | cc-by | cc by( [1-4] 0)?
cc by | cc-by-sa | cc by sa( [1-4] 0)?
cc by | cc-by-nd | cc by nd( [1-4] 0)?
cc by | cc-by-nc | cc by nc( [1-4] 0)?
cc by | cc-by-nc-sa | cc by nc sa( [1-4] 0)?
cc by | cc-by-nc-nd | cc by nc nd( [1-4] 0)?
open database | odbl-1.0 | open (data commons open )?database licen[cs]e
open data commons | odc-by-1.0 | open data commons attribution licen[cs]e
open data commons | pddl-1.0 | open data commons public domain dedication( and)? licen[cs]e
community data | cdla | community data licen[cs]e agreement
open government | ogl | open government licen[cs]e
llama | llama | llama (2 |3 |3 1 |3 2 )?community licen[cs]e( agreement)?
rail | openrail | (open)?rail( m)? licen[cs]e
responsible ai | openrail | responsible ai licen[cs]es?
"""

#: Notices that put a work under a licence.
NOTICES = """
mit license | mit | (released|distributed|licensed|available|provided) under (the )?(terms of )?(the )?mit license
apache license | apache-2.0 | licensed under the apache license version 2 0( the license)?
apache license | apache | (released|distributed|licensed|available|provided) under (the )?(terms of )?(the )?apache license
www apache org | apache-2.0 | (https? )?www apache org licenses license 2 0
bsd | bsd | (released|distributed|licensed|available|provided) under (the )?(terms of )?(the |a )?(new |modified |simplified )?bsd( style)? licen[cs]e
bsd style | bsd | governed by a bsd style licen[cs]e that can be found in the license file
general public license | gpl | (released|distributed|licensed|available|provided) under (the )?(terms of )?(the )?(gnu )?general public license
either version 2 | gpl-2.0-or-later | either version 2 of the license or at your option any later version
either version 3 | gpl-3.0-or-later | either version 3 of the license or at your option any later version
either version 2 1 | lgpl-2.1-or-later | either version 2 1 of the license or at your option any later version
version 2 only | gpl-2.0-only | general public license version 2 only
lesser general | lgpl | under the terms of the gnu lesser general public license
affero | agpl | under the terms of the gnu affero general public license
www gnu org | gpl | (https? )?www gnu org licenses gpl( [23] 0)?( html| txt)?
www gnu org | lgpl | (https? )?www gnu org licenses lgpl( [23] [01])?( html| txt)?
www gnu org | agpl | (https? )?www gnu org licenses agpl( 3 0)?( html| txt)?
mozilla | mpl-2.0 | subject to the terms of the mozilla public license v 2 0
mozilla org | mpl-2.0 | (https? )?(www )?mozilla org mpl 2 0
mozilla | mpl-1.1 | subject to the mozilla public license version 1 1
eclipse | epl-2.0 | made available under the terms of the eclipse public license( v)? 2 0
eclipse | epl-1.0 | made available under the terms of the eclipse public license v1? ?(1 )?0
common development | cddl | subject to the terms of the common development and distribution license( the license)?
artistic | artistic | (released|distributed|licensed|available) under (the )?(terms of )?the artistic licen[cs]e
boost | bsl-1.0 | distributed under the boost software license version 1 0
boost org | bsl-1.0 | (https? )?www boost org license 1 0 txt
isc | isc | (released|distributed|licensed|available) under (the )?(terms of )?the isc licen[cs]e
zlib | zlib | (released|distributed|licensed|available) under (the )?(terms of )?the zlib licen[cs]e
creativecommons org | cc-by | creativecommons org licenses by( [1-4] 0)?
creativecommons org | cc-by-sa | creativecommons org licenses by sa( [1-4] 0)?
creativecommons org | cc-by-nd | creativecommons org licenses by nd( [1-4] 0)?
creativecommons org | cc-by-nc | creativecommons org licenses by nc( [1-4] 0)?
creativecommons org | cc-by-nc-sa | creativecommons org licenses by nc sa( [1-4] 0)?
creativecommons org | cc-by-nc-nd | creativecommons org licenses by nc nd( [1-4] 0)?
creativecommons org | cc0-1.0 | creativecommons org publicdomain zero 1 0
opensource org | mit | (https? )?(www )?opensource org licenses mit( license)?( php)?
opensource org | bsd | (https? )?(www )?opensource org licenses bsd( license)?( [234] clause)?
opensource org | apache-2.0 | (https? )?(www )?opensource org licenses apache 2 0
unlicense org | unlicense | (https? )?(www )?unlicense org
openfontlicense | ofl-1.1 | (https? )?(www )?openfontlicense org
all rights reserved | proprietary | proprietary and confidential( [a-z]+){0,6} all rights reserved
proprietary | proprietary | (confidential and proprietary|proprietary and confidential)( information)?
unauthorized | proprietary | unauthorized (copying|use|reproduction|distribution) of this (file|software|document|work)
"""

#: Machine-readable tags.
TAGS = """
spdx | mit | spdx license identifier mit
spdx | apache-2.0 | spdx license identifier apache 2 0
spdx | bsd-2-clause | spdx license identifier bsd 2 clause
spdx | bsd-3-clause | spdx license identifier bsd 3 clause
spdx | gpl-2.0 | spdx license identifier gpl 2 0( only| or later)?
spdx | gpl-3.0 | spdx license identifier gpl 3 0( only| or later)?
spdx | lgpl-2.1 | spdx license identifier lgpl 2 1( only| or later)?
spdx | lgpl-3.0 | spdx license identifier lgpl 3 0( only| or later)?
spdx | agpl-3.0 | spdx license identifier agpl 3 0( only| or later)?
spdx | mpl-2.0 | spdx license identifier mpl 2 0
spdx | epl-2.0 | spdx license identifier epl 2 0
spdx | isc | spdx license identifier isc
spdx | zlib | spdx license identifier zlib
spdx | bsl-1.0 | spdx license identifier bsl 1 0
spdx | unlicense | spdx license identifier unlicense
spdx | cc0-1.0 | spdx license identifier cc0 1 0
spdx | cc-by-4.0 | spdx license identifier cc by 4 0
spdx | cc-by-sa-4.0 | spdx license identifier cc by sa 4 0
osi approved | mit | license osi approved mit license
osi approved | apache | license osi approved apache software license
osi approved | bsd | license osi approved bsd license
osi approved | gpl | license osi approved gnu general public license( v[23])?
"""

#: Sentences of licence texts.
TEXTS = """
free of charge | mit | permission is hereby granted free of charge to any person obtaining a copy of this software
the above copyright | mit | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
noninfringement | mit | implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
permission to use | isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
redistribution and use | bsd | redistribution and use in source and binary forms with or without modification are permitted
redistributions | bsd | redistributions of source code must retain the above copyright notice
redistributions | bsd | redistributions in binary form must reproduce the above copyright notice
endorse or promote | bsd-3-clause | may be used to endorse or promote products derived from this software without specific prior written permission
all advertising | bsd-4-clause | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
you may not use this | apache-2.0 | you may not use this file except in compliance with the license
perpetual worldwide | apache-2.0 | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
everyone is permitted | gpl | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
free software you can | gpl | (this program|it) is free software you can redistribute it and or modify it under the terms of the gnu general public license
hope that it will be | gpl | distributed in the hope that it will be useful but without any warranty
you should have received | gpl | you should have received a copy of the gnu general public license along with
you should have received | lgpl | you should have received a copy of the gnu lesser general public license along with
you should have received | agpl | you should have received a copy of the gnu affero general public license along with
linking | lgpl | work that uses the library( [a-z]+){0,12} linking
remotely through | agpl-3.0 | users interacting with it remotely through a computer network
source code form | mpl-2.0 | this source code form is subject to the terms of the mozilla public license
incompatible with secondary | mpl-2.0 | incompatible with secondary licenses
program and the accompanying | epl | this program and the accompanying materials are made available under the terms of
as is without any express | zlib | provided as is without any express or implied warranty in no event will the authors be held liable
must not be misrepresented | zlib | the origin of this software must not be misrepresented
machine executable | bsl-1.0 | solely in the form of machine executable object code generated by a source language processor
free and unencumbered | unlicense | this is free and unencumbered software released into the public domain
buy me a beer | beerware | you can buy me a beer in return
reserved font name | ofl-1.1 | no modified version of the font software may use the reserved font names?
dedicated the work | cc0-1.0 | has dedicated the work to the public domain by waiving all of his or her rights to the work
appropriate credit | cc-by | you must give appropriate credit provide a link to the license and indicate if changes were made
commercial purposes | cc-by-nc | you may not use the material for commercial purposes
same license as the original | cc-by-sa | you must distribute your contributions under the same license as the original
"""


class Signature(NamedTuple):
    level: int
    weight: float
    keyword: str
    label: str
    pattern: str


#: Labels and phrases that are always reported, at every place.
ALWAYS = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def signatures() -> list[Signature]:
    """All signatures in order: level, then as written."""
    levels = [(NAMES, 0.5), (NOTICES, 0.8), (TAGS, 0.9), (TEXTS, 1.0)]
    return [
        Signature(level, weight, *(part.strip() for part in line.split("|", 2)))
        for level, (table, weight) in enumerate(levels, 1)
        for line in table.strip().splitlines()
    ]


def triggers() -> list[str]:
    """Strings of which every text that any signature matches holds at least one.

    Most signatures cannot match without "licen"; the others add their keyword.
    """
    found = {}
    for rule in signatures():
        needed, optional = rule.pattern, 1
        while optional:
            needed, optional = re.subn(r"\([^()]*\)(\?|\{0,\d+\})", "", needed)
        found["licen" if "licen" in needed else rule.keyword] = None
    return list(found)
