"""Signatures of software, content and data licences.

Patterns are matched against a text's words in lower case, joined by single spaces, so "GPL-3.0"
reads "gpl 3 0". A line in brackets names a keyword: the rules below it are tried only on texts
that hold it, so it has to be part of the notices that they match. Earlier rules outrank later ones.
"""

SIGNATURES = r"""
[affero]
agpl-3.0-or-later  gnu affero general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:0 )?(?:of the license )?or (?:at your option )?any later version
agpl-3.0-only      gnu affero general public license (?:as published by the free software foundation )?version 3 (?:0 )?only
agpl-3.0           (?:gnu )?affero general public license (?:v|version )?3(?: 0)?
agpl-1.0           affero general public license (?:v|version )?1(?: 0)?
agpl               (?:gnu )?affero general public license
[agpl]
agpl-3.0-or-later  agpl (?:v|version )?3(?: 0)? or later
agpl-3.0-only      agpl (?:v|version )?3(?: 0)? only
agpl-3.0           agpl ?(?:v|version )?3(?: 0)?
agpl-1.0           agpl ?(?:v|version )?1(?: 0)?
[lesser]
lgpl-3.0-or-later  gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:0 )?(?:of the license )?or (?:at your option )?any later version
lgpl-2.1-or-later  gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 2 1 (?:of the license )?or (?:at your option )?any later version
lgpl-3.0           (?:gnu )?lesser general public license (?:v|version )?3(?: 0)?
lgpl-2.1           (?:gnu )?lesser general public license (?:v|version )?2 1
lgpl               (?:gnu )?lesser general public license
[library]
lgpl-2.0-or-later  gnu library general public license (?:as published by the free software foundation )?(?:either )?version 2 (?:0 )?(?:of the license )?or (?:at your option )?any later version
lgpl-2.0           (?:gnu )?library general public license (?:v|version )?2(?: 0)?
lgpl               gnu library general public license
[lgpl]
lgpl-3.0-or-later  lgpl (?:v|version )?3(?: 0)? or later
lgpl-3.0-only      lgpl (?:v|version )?3(?: 0)? only
lgpl-3.0           lgpl ?(?:v|version )?3(?: 0)?
lgpl-2.1-or-later  lgpl (?:v|version )?2 1 or later
lgpl-2.1-only      lgpl (?:v|version )?2 1 only
lgpl-2.1           lgpl ?(?:v|version )?2 1
lgpl-2.0           lgpl ?(?:v|version )?2(?: 0)?
[general public]
gpl-3.0-or-later   gnu general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:0 )?(?:of the license )?or (?:at your option )?any later version
gpl-2.0-or-later   gnu general public license (?:as published by the free software foundation )?(?:either )?version 2 (?:0 )?(?:of the license )?or (?:at your option )?any later version
gpl-2.0-only       gnu general public license version 2 only
gpl-3.0-only       gnu general public license version 3 only
gpl-3.0            (?:gnu )?general public license (?:v|version )?3(?: 0)?
gpl-2.0            (?:gnu )?general public license (?:v|version )?2(?: 0)?
gpl-1.0            (?:gnu )?general public license (?:v|version )?1(?: 0)?
gpl                under the terms of the gnu general public license
[gpl]
gpl-2.0-with-classpath-exception  gpl ?(?:v|version )?2(?: 0)? with (?:the )?classpath exception
gpl-3.0-or-later   gpl (?:v|version )?3(?: 0)? or later
gpl-2.0-or-later   gpl (?:v|version )?2(?: 0)? or later
gpl-3.0-only       gpl (?:v|version )?3(?: 0)? only
gpl-2.0-only       gpl (?:v|version )?2(?: 0)? only
gpl-3.0            (?:gnu )?gpl ?(?:v|version )?3(?: 0)?
gpl-2.0            (?:gnu )?gpl ?(?:v|version )?2(?: 0)?
gpl                (?:licensed|released|distributed) under the (?:gnu )?gpl
[free documentation]
gfdl-1.3           gnu free documentation license version 1 3
gfdl-1.2           gnu free documentation license version 1 2
gfdl-1.1           gnu free documentation license version 1 1
gfdl               gnu free documentation license
[apache]
apache-2.0         licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0-with-llvm-exception  apache license (?:v|version )?2 0 with llvm exceptions?
apache-2.0         apache (?:software )?license (?:v|version )?2(?: 0)?
apache-2.0         apache 2 0(?: license)?
apache-1.1         apache (?:software )?license (?:v|version )?1 1
apache-1.0         apache (?:software )?license (?:v|version )?1 0
apache             apache software license
[permission is hereby granted]
mit                permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
bsl-1.0            permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
icu                permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute and or sell copies
ofl-1.1            permission is hereby granted free of charge to any person obtaining a copy of the font software
[permission to use copy modify]
isc                permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd               permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd               permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
ntp                permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
postgresql         permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
[mit license]
mit                (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit license
mit                the mit license mit
mit-modern         modern mit license
[mit]
mit-0              mit no attribution license
mit-0              mit no attribution
mit                mit licen[cs]ed
mit                license mit
mit                expat mit
[expat]
mit                expat license
[all advertising materials]
bsd-4-clause       all advertising materials mentioning features or use of this software must display the following acknowledge?ment
[endorse or promote products]
bsd-3-clause       neither the names? of .{1,120}? nor the names of (?:its|their|the) contributors may be used to endorse or promote products
bsd-3-clause       may not be used to endorse or promote products derived from this software without specific prior written permission
[redistribution and use in source and binary forms]
bsd-4-clause       redistribution and use in source and binary forms .{1,900}? all advertising materials mentioning features or use of this software .{1,900}? endorse or promote products
bsd-3-clause       redistribution and use in source and binary forms .{1,1200}? endorse or promote products
bsd-2-clause       redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
[bsd]
bsd-3-clause-clear  bsd 3 clause clear
bsd-3-clause-lbnl  bsd 3 clause lbnl
bsd-2-clause-patent  bsd 2 clause (?:plus )?patent
bsd-4-clause       bsd 4 clause
bsd-3-clause       bsd 3 clause
bsd-2-clause       bsd 2 clause
bsd-1-clause       bsd 1 clause
0bsd               (?:0bsd|bsd zero clause|zero clause bsd)
bsd-3-clause       (?:new|modified|revised|three clause|3 clause) bsd license
bsd-2-clause       (?:simplified bsd|freebsd|two clause bsd|2 clause bsd) license
bsd-4-clause       (?:original|old|four clause|4 clause) bsd license
bsd                bsd (?:style )?license
[cc0]
cc0-1.0            cc0(?: 1 0)?(?: universal)?
[creative commons]
cc0-1.0            creative commons (?:cc0|zero)(?: 1 0)?
cc-by-nc-sa        creative commons attribution non ?commercial share ?alike(?: \d \d)?
cc-by-nc-nd        creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?
cc-by-nc           creative commons attribution non ?commercial(?: \d \d)?
cc-by-sa           creative commons attribution share ?alike(?: \d \d)?
cc-by-nd           creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?
cc-by-4.0          creative commons attribution 4 0
cc-by-3.0          creative commons attribution 3 0
cc-by-2.5          creative commons attribution 2 5
cc-by-2.0          creative commons attribution 2 0
cc-by              creative commons attribution
cc-pddc            creative commons public domain
[creativecommons]
cc0-1.0            creativecommons org publicdomain zero 1 0
cc-pdm-1.0         creativecommons org publicdomain mark 1 0
cc-by-nc-sa-4.0    creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0    creativecommons org licenses by nc nd 4 0
cc-by-nc-sa        creativecommons org licenses by nc sa
cc-by-nc-nd        creativecommons org licenses by nc nd
cc-by-nc           creativecommons org licenses by nc
cc-by-nd           creativecommons org licenses by nd
cc-by-sa           creativecommons org licenses by sa
cc-by              creativecommons org licenses by
[cc by]
cc-by-nc-sa-4.0    cc by nc sa 4 0
cc-by-nc-sa-3.0    cc by nc sa 3 0
cc-by-nc-nd-4.0    cc by nc nd 4 0
cc-by-nc-nd-3.0    cc by nc nd 3 0
cc-by-nc-4.0       cc by nc 4 0
cc-by-nc-3.0       cc by nc 3 0
cc-by-nd-4.0       cc by nd 4 0
cc-by-nd-3.0       cc by nd 3 0
cc-by-sa-4.0       cc by sa 4 0
cc-by-sa-3.0       cc by sa 3 0
cc-by-4.0          cc by 4 0
cc-by-3.0          cc by 3 0
cc-by-2.5          cc by 2 5
cc-by-nc-sa        cc by nc sa
cc-by-nc-nd        cc by nc nd
cc-by-nc           cc by nc
cc-by-nd           cc by nd
cc-by-sa           cc by sa
[mozilla]
mpl-2.0            this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0            mozilla public license (?:v |version )?2(?: 0)?
mpl-1.1            mozilla public license (?:v |version )?1 1
mpl-1.0            mozilla public license (?:v |version )?1 0
mpl                mozilla public license
[mpl]
mpl-2.0            mpl (?:v|version )?2(?: 0)?
mpl-1.1            mpl (?:v|version )?1 1
[eclipse]
epl-2.0            eclipse public license (?:v|version )?2(?: 0)?
epl-1.0            eclipse public license (?:v|version )?1(?: 0)?
edl-1.0            eclipse distribution license
epl                eclipse public license
[epl]
epl-2.0            epl (?:v|version )?2(?: 0)?
epl-1.0            epl (?:v|version )?1(?: 0)?
[common]
cddl-1.1           common development and distribution license (?:cddl )?(?:v|version )?1 1
cddl-1.0           common development and distribution license (?:cddl )?(?:v|version )?1 0
cddl               common development and distribution license
cpl-1.0            common public license(?: (?:v|version )?1 0)?
cpal-1.0           common public attribution license
[cddl]
cddl-1.1           cddl (?:v|version )?1 1
cddl-1.0           cddl (?:v|version )?1 0
[european union]
eupl-1.2           european union public licence (?:v|version )?1 2
eupl-1.1           european union public licence (?:v|version )?1 1
eupl               european union public licen[cs]e
[eupl]
eupl-1.2           eupl (?:v|version )?1 2
eupl-1.1           eupl (?:v|version )?1 1
[public domain]
unlicense          this is free and unencumbered software released into the public domain
public-domain      (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain      this (?:work|file|software|text) is in the public domain
pddl-1.0           public domain dedication and licen[cs]e
[unlicense]
unlicense          (?:the )?unlicense license
unlicense          unlicense org
[open database]
odbl-1.0           open database license(?: (?:v|version )?1 0)?
[open data commons]
odc-by-1.0         open data commons attribution license
pddl-1.0           open data commons public domain
[odbl]
odbl-1.0           odbl(?: (?:v|version )?1 0)?
[data license]
cdla-permissive-2.0  community data license agreement permissive (?:v|version )?2 0
cdla-permissive-1.0  community data license agreement permissive
cdla-sharing-1.0   community data license agreement sharing
[open government]
ogl-uk-3.0         open government licen[cs]e (?:v|version )?3 0
ogl-uk-2.0         open government licen[cs]e (?:v|version )?2 0
ogl                open government licen[cs]e
[artistic]
artistic-2.0       artistic license (?:v|version )?2(?: 0)?
artistic-1.0-perl  artistic license perl 1 0
artistic-1.0       artistic license (?:v|version )?1(?: 0)?
artistic           (?:the )?artistic license
clarified-artistic  clarified artistic license
[same terms as perl]
artistic-1.0-or-gpl  under the same terms as perl itself
[boost]
bsl-1.0            boost software license(?: (?:v|version )?1 0)?
[business source]
busl-1.1           business source license(?: (?:v|version )?1 1)?
[server side]
sspl-1.0           server side public license(?: (?:v|version )?1)?
[elastic license]
elastic-2.0        elastic license (?:v|version )?2(?: 0)?
elastic-1.0        elastic license
[polyform]
polyform-noncommercial-1.0.0  polyform non ?commercial license
polyform-small-business-1.0.0  polyform small business license
[zlib]
zlib-acknowledgement  zlib libpng license with acknowledgement
zlib               zlib(?: libpng)? license
[png reference]
libpng-2.0         png reference library license version 2
[libpng]
libpng             libpng license
[altered source versions]
zlib               altered source versions must be plainly marked as such
[openssl]
openssl            openssl license
openssl            developed by the openssl project for use in the openssl toolkit
[ssleay]
ssleay             original ssleay license
[python]
python-2.0         python software foundation license (?:v|version )?2
psf-2.0            psf license agreement for python
python-2.0         python license
[cnri]
cnri-python        cnri open source license agreement
[php]
php-3.01           php license (?:v|version )?3 01
php-3.0            php license (?:v|version )?3 0
[ruby]
ruby               ruby license
[open font]
ofl-1.1            sil open font license (?:v|version )?1 1
ofl-1.0            sil open font license (?:v|version )?1 0
ofl                (?:sil )?open font license
[academic]
afl-3.0            academic free license (?:v|version )?3 0
afl-2.1            academic free license (?:v|version )?2 1
afl                academic free license
[educational community]
ecl-2.0            educational community license (?:v|version )?2 0
[open software license]
osl-3.0            open software license (?:v|version )?3 0
osl-2.1            open software license (?:v|version )?2 1
osl                open software license
[microsoft]
ms-pl              microsoft public license
ms-rl              microsoft reciprocal license
[ms pl]
ms-pl              license ms pl
[university of illinois]
ncsa               university of illinois ncsa open source license
[w3c]
w3c                w3c software (?:notice and|and document) license
w3c                w3c software and document notice and license
[wtfpl]
wtfpl              wtfpl(?: (?:v|version )?2)?
[what the fuck]
wtfpl              do what the fuck you want to public license
[beerware]
beerware           beerware license
[the x11]
x11                the x11 license
[unicode]
unicode-dfs-2016   unicode inc license agreement data files and software
unicode-3.0        unicode license (?:v|version )?3
[blue oak]
blueoak-1.0.0      blue oak model license(?: 1 0 0)?
[cecill]
cecill-c           cecill c(?: license)?
cecill-b           cecill b(?: license)?
cecill-2.1         cecill (?:v|version )?2 1
cecill             cecill(?: free software)? licen[cs]e
[mulan]
mulanpsl-2.0       mulan permissive software license (?:v|version )?2
mulanpsl-1.0       mulan permissive software license
[universal permissive]
upl-1.0            universal permissive license(?: (?:v|version )?1 0)?
[reciprocal]
rpl-1.5            reciprocal public license (?:v|version )?1 5
[realnetworks]
rpsl-1.0           realnetworks public source license
[ibm]
ipl-1.0            ibm public license(?: (?:v|version )?1 0)?
[intel]
intel              intel open source license
[apple]
apsl-2.0           apple public source license (?:v|version )?2 0
apsl-1.0           apple public source license
[netscape]
npl-1.1            netscape public license (?:v|version )?1 1
npl-1.0            netscape public license
[sun]
sissl              sun industry standards source license
spl-1.0            sun public license
[sleepycat]
sleepycat          sleepycat license
[latex]
lppl-1.3c          latex project public license (?:v|version )?1 3c
lppl-1.3a          latex project public license (?:v|version )?1 3a
lppl               latex project public license
[vim]
vim                vim license
[openrail]
openrail-m         (?:bigscience |creativeml )?openrail m(?: license)?
openrail           openrail license
[responsible ai]
rail               responsible ai license
[llama]
llama-community    llama(?: \d)*(?: community)? license agreement
[all rights reserved]
proprietary        all rights reserved unauthorized (?:copying|use|reproduction|distribution)
[proprietary]
proprietary        proprietary and confidential
proprietary        (?:under|subject to) (?:a|the) proprietary license
[commercial license]
commercial         (?:requires|under|purchase) a commercial license
[spdx]
spdx-reference     spdx license identifier [a-z0-9]+
[dual licensed]
dual               dual licensed under
[free art]
lal-1.3            free art license (?:v|version )?1 3
lal                free art license
[hippocratic]
hippocratic-2.1    hippocratic license(?: (?:v|version )?2 1)?
[for good not evil]
json               the software shall be used for good not evil
[curl]
curl               curl license
[info zip]
info-zip           info zip license
[imagemagick]
imagemagick        imagemagick license
[freetype]
ftl                freetype (?:project )?license
[independent jpeg]
ijg                independent jpeg group s? ?software
[solderpad]
shl-2.1            solderpad hardware license (?:v|version )?2 1
shl-0.51           solderpad hardware license
[cern]
cern-ohl-s-2.0     cern open hardware licen[cs]e (?:version 2 )?strongly reciprocal
cern-ohl-w-2.0     cern open hardware licen[cs]e (?:version 2 )?weakly reciprocal
cern-ohl-p-2.0     cern open hardware licen[cs]e (?:version 2 )?permissive
cern-ohl           cern open hardware licen[cs]e
[tapr]
tapr-ohl-1.0       tapr open hardware license
[zope]
zpl-2.1            zope public license (?:v|version )?2 1
zpl                zope public license
"""
