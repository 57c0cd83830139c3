"""Signatures of licence notices, matched against lower-case words parted by single blanks.

One rule a line: label, priority, confidence, keyword, pattern. The pattern is
tried only on texts that hold the keyword. Where one match lies within another,
the one with the higher priority stays, and of equals the longer.
"""

SIGNATURES = r"""
mit 60 0.95 mit (?:released|licensed|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?mit
mit 50 0.9 mit (?:the )?mit licen[cs]e
mit 70 1.0 hereby permission is hereby granted free of charge to any person obtaining a copy of this software
mit 40 0.8 spdx spdx license identifier mit
mit-0 80 1.0 attribution mit no attribution
mit-0 75 0.95 mit mit 0
x11 75 0.95 x11 x11 licen[cs]e
isc 60 0.95 isc (?:licensed |released |distributed )?(?:under )?(?:the )?isc licen[cs]e
isc 70 1.0 hereby permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc 40 0.8 spdx spdx license identifier isc
apache-1.1 75 0.95 apache apache (?:software )?licen[cs]e (?:version |v )?1 1
apache-2.0 75 1.0 apache (?:(?:licensed |released |distributed )?under )?(?:the )?apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-2.0 75 0.95 apache apache 2 0
apache-2.0 80 1.0 apache licensed under the apache license version 2 0 the license
apache-2.0 70 0.95 apache www apache org licenses license 2 0
apache 50 0.8 apache (?:licensed |released |distributed )?(?:under )?(?:the )?apache (?:software )?licen[cs]e
bsd-2-clause 75 1.0 bsd (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?
bsd-2-clause 75 1.0 bsd bsd (?:2|two) clause(?: licen[cs]e)?
bsd-3-clause 75 1.0 bsd (?:new|revised|modified|3 clause|three clause) bsd(?: licen[cs]e)?
bsd-3-clause 75 1.0 bsd bsd (?:3|three) clause(?: licen[cs]e)?
bsd-3-clause 70 1.0 endorse neither the name of .{1,80} nor the names of its contributors may be used to endorse
bsd-4-clause 75 1.0 bsd (?:original|4 clause|four clause) bsd(?: licen[cs]e)?
bsd-4-clause 75 1.0 bsd bsd (?:4|four) clause(?: licen[cs]e)?
bsd-4-clause 70 1.0 advertising all advertising materials mentioning features or use of this software must display
bsd 50 0.85 bsd (?:licensed |released |distributed )?(?:under )?(?:the |a )?bsd(?: style)? licen[cs]e
bsd 40 0.9 redistribution redistribution and use in source and binary forms with or without modification are permitted
0bsd 80 1.0 bsd (?:zero clause bsd|0bsd|bsd zero clause)
agpl-3.0 85 1.0 affero (?:gnu )?affero general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?3(?: 0)?
agpl-3.0 85 0.95 agpl agpl ?(?:version |v ?)?3(?: 0)?
agpl 80 0.9 affero (?:gnu )?affero general public licen[cs]e
agpl 60 0.85 agpl agpl
lgpl-2.0 85 1.0 library (?:gnu )?library general public licen[cs]e (?:version |v ?)?2(?: 0)?
lgpl-2.1 85 1.0 lesser (?:gnu )?lesser general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?2 1
lgpl-3.0 85 1.0 lesser (?:gnu )?lesser general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?3(?: 0)?
lgpl-2.1 85 0.95 lgpl lgpl ?(?:version |v ?)?2 1
lgpl-3.0 85 0.95 lgpl lgpl ?(?:version |v ?)?3(?: 0)?
lgpl 80 0.9 lesser (?:gnu )?lesser general public licen[cs]e
lgpl 60 0.85 lgpl lgpl
gpl-1.0 75 1.0 general (?:gnu )?general public licen[cs]e (?:version |v ?)1(?: 0)?
gpl-2.0 75 1.0 general (?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)2(?: 0)?
gpl-3.0 75 1.0 general (?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)3(?: 0)?
gpl-2.0 75 0.95 gpl (?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?
gpl-3.0 75 0.95 gpl (?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?
gpl 50 0.85 gnu gnu general public licen[cs]e
gpl 45 0.8 gpl (?:gnu )?gpl
gpl 40 0.8 foundation under the terms of the gnu general public licen[cs]e as published by the free software foundation
gfdl 75 1.0 documentation (?:gnu )?free documentation licen[cs]e
gfdl 60 0.9 gfdl gfdl
mpl-1.1 75 1.0 mozilla mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-2.0 75 1.0 mozilla mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
mpl-2.0 75 0.95 mpl mpl ?(?:version |v ?)?2(?: 0)?
mpl 50 0.9 mozilla mozilla public licen[cs]e
epl-1.0 75 1.0 eclipse eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?
epl-2.0 75 1.0 eclipse eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?
epl 50 0.9 eclipse eclipse public licen[cs]e
eupl 60 0.95 union european union public licen[cs]e
eupl 60 0.9 eupl eupl(?: 1 [012])?
cddl 60 0.95 cddl (?:common development and distribution licen[cs]e|cddl)(?: 1 [01])?
cddl 60 0.95 distribution common development and distribution licen[cs]e
cpl-1.0 60 0.95 common common public licen[cs]e(?: version)?(?: 1 0)?
ms-pl 60 0.95 microsoft microsoft public licen[cs]e
ms-rl 60 0.95 reciprocal microsoft reciprocal licen[cs]e
artistic-2.0 75 1.0 artistic artistic licen[cs]e (?:version |v ?)?2(?: 0)?
artistic 50 0.9 artistic artistic licen[cs]e
bsl-1.0 60 0.95 boost boost software licen[cs]e(?: version)?(?: 1 0)?
busl-1.1 60 0.95 business business source licen[cs]e(?: version)?(?: 1 1)?
sspl-1.0 60 0.95 server server side public licen[cs]e
elastic-2.0 60 0.95 elastic elastic licen[cs]e(?: version)?(?: 2 0)?
zlib 60 0.95 zlib zlib(?: libpng)? licen[cs]e
zlib 70 1.0 warranty this software is provided as is without any express or implied warranty
openssl 60 0.95 openssl openssl licen[cs]e
python-2.0 60 0.95 python python (?:software foundation )?licen[cs]e
php-3.01 60 0.95 php php licen[cs]e(?: version)?(?: 3 0?1)?
postgresql 60 0.95 postgresql postgresql licen[cs]e
ruby 60 0.95 ruby ruby licen[cs]e
unlicense 60 1.0 unlicense (?:the )?unlicense
unlicense 70 1.0 unencumbered this is free and unencumbered software released into the public domain
wtfpl 60 1.0 wtfpl wtfpl
ofl-1.1 60 0.95 sil sil open font licen[cs]e(?: version)?(?: 1 1)?
odbl-1.0 60 0.95 database open database licen[cs]e
odc-by-1.0 60 0.95 attribution open data commons attribution licen[cs]e
pddl-1.0 60 0.95 dedication public domain dedication and licen[cs]e
ogl 60 0.9 government open government licen[cs]e
cc0-1.0 85 1.0 cc0 cc0(?: 1 0)?(?: universal)?
cc0-1.0 85 1.0 creative creative commons (?:zero|cc0)
cc-by-nc-nd 95 1.0 cc cc by nc nd(?: [1-4] 0)?
cc-by-nc-sa 95 1.0 cc cc by nc sa(?: [1-4] 0)?
cc-by-nc 90 1.0 cc cc by nc(?: [1-4] 0)?
cc-by-nd 90 1.0 cc cc by nd(?: [1-4] 0)?
cc-by-sa 90 1.0 cc cc by sa(?: [1-4] 0)?
cc-by-nc-nd 95 1.0 commons (?:creative commons )attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa 95 1.0 commons (?:creative commons )attribution non ?commercial share ?alike
cc-by-nc 90 1.0 commons (?:creative commons )attribution non ?commercial
cc-by-nd 90 1.0 commons (?:creative commons )attribution no ?deriv(?:ative)?s
cc-by-sa 90 1.0 commons (?:creative commons )attribution share ?alike
cc-by 80 0.95 commons creative commons attribution(?: [1-4] 0)?
cc 50 0.8 commons creative commons(?: licen[cs]e)?
public-domain 50 0.85 domain (?:in|into|to) the public domain
proprietary 60 0.9 proprietary proprietary and confidential
proprietary 60 0.9 unauthorized unauthorized (?:copying|reproduction|use|distribution) of this
proprietary 50 0.8 permission may not be (?:reproduced|copied|distributed|published) without (?:prior )?(?:written )?permission
commercial 50 0.8 commercial (?:under a|commercial) commercial licen[cs]e
eula 50 0.8 eula (?:end user licen[cs]e agreement|eula)
eula 50 0.8 agreement end user licen[cs]e agreement
afl-3.0 75 0.95 licen academic free licen[cs]e (?:version |v ?)?3(?: 0)?
afl 60 0.95 licen academic free licen[cs]e
osl-3.0 75 0.95 licen open software licen[cs]e (?:version |v ?)?3(?: 0)?
osl 60 0.95 licen open software licen[cs]e
zpl 60 0.95 licen zope public licen[cs]e
w3c 60 0.95 licen w3c (?:software|document)(?: and document)?(?: notice and)? licen[cs]e
ncsa 60 0.95 licen (?:university of illinois )?ncsa open source licen[cs]e
cecill-b 75 0.95 cecill cecill b
cecill-c 75 0.95 cecill cecill c
cecill 60 0.9 cecill cecill
apsl 60 0.95 licen apple public source licen[cs]e
ipl-1.0 60 0.95 licen ibm public licen[cs]e
spl-1.0 60 0.95 licen sun public licen[cs]e
sissl 60 0.95 licen sun industry standards source licen[cs]e
npl 60 0.95 licen netscape public licen[cs]e
lpl 60 0.95 licen lucent public licen[cs]e
qpl-1.0 60 0.95 licen (?:the )?q public licen[cs]e
rpl 60 0.95 licen reciprocal public licen[cs]e
cpal-1.0 60 0.95 licen common public attribution licen[cs]e
rpsl 60 0.95 licen realnetworks public source licen[cs]e
nokia 60 0.95 licen nokia open source licen[cs]e
intel 60 0.95 licen intel open source licen[cs]e
watcom-1.0 60 0.95 licen sybase open watcom public licen[cs]e
sleepycat 60 0.95 licen sleepycat licen[cs]e
lppl 60 0.95 licen latex project public licen[cs]e
ecl-2.0 60 0.95 licen educational community licen[cs]e
upl-1.0 60 0.95 licen universal permissive licen[cs]e
blueoak-1.0.0 60 0.95 licen blue oak model licen[cs]e
mulanpsl 60 0.95 licen mulan (?:permissive software|psl) licen[cs]e
eiffel 60 0.95 licen eiffel forum licen[cs]e
vovida 60 0.95 licen vovida software licen[cs]e
simpl-2.0 60 0.95 licen simple public licen[cs]e
ngpl 90 0.95 licen nethack general public licen[cs]e
hpnd 60 0.95 disclaimer historical permission notice and disclaimer
nasa-1.3 60 0.95 nasa nasa open source agreement
cern-ohl 60 0.95 licen cern open hardware licen[cs]e
tapr-ohl 60 0.95 licen tapr open hardware licen[cs]e
solderpad 60 0.95 licen solderpad (?:hardware )?licen[cs]e
free-art 60 0.95 licen (?:free art licen[cs]e|licen[cs]e art libre)
dsl 60 0.95 licen design science licen[cs]e
opl 60 0.95 licen open publication licen[cs]e
opencontent 60 0.95 licen open ?content licen[cs]e
info-zip 60 0.95 licen info zip licen[cs]e
libpng 60 0.95 licen libpng licen[cs]e
freetype 60 0.95 licen freetype (?:project )?licen[cs]e
imagemagick 60 0.95 licen imagemagick licen[cs]e
vim 60 0.95 licen vim licen[cs]e
curl 60 0.95 licen curl licen[cs]e
tcl 60 0.95 licen tcl(?: tk)? licen[cs]e
ntp 60 0.95 licen ntp licen[cs]e
icu 60 0.95 licen icu licen[cs]e
unicode 60 0.95 licen unicode licen[cs]e
json 70 1.0 evil the software shall be used for good not evil
beerware 60 0.95 licen beer ?ware licen[cs]e
jabber 60 0.95 licen jabber open source licen[cs]e
bittorrent 60 0.95 licen bittorrent open source licen[cs]e
ubuntu-font 60 0.95 licen ubuntu font licen[cs]e
arphic 60 0.95 licen arphic public licen[cs]e
ipa-font 60 0.95 licen ipa font licen[cs]e
ofl-1.1 50 0.9 licen open font licen[cs]e
commons-clause 60 0.95 licen commons clause licen[cs]e
polyform 60 0.95 licen polyform (?:noncommercial|small business|shield|strict|perimeter|free trial|internal use) licen[cs]e
parity 60 0.95 licen parity public licen[cs]e
prosperity 60 0.95 licen prosperity public licen[cs]e
hippocratic 60 0.95 licen hippocratic licen[cs]e
anti-996 60 0.95 licen anti 996 licen[cs]e
confluent 60 0.95 licen confluent community licen[cs]e
redis 60 0.95 licen redis source available licen[cs]e
timescale 60 0.95 licen timescale licen[cs]e
fsl-1.1 60 0.95 licen functional source licen[cs]e
openrail 60 0.95 licen open ?rail(?: m)? licen[cs]e
llama 60 0.95 licen llama (?:[234] )?(?:[0-9] )?community licen[cs]e
cdla 60 0.95 licen community data licen[cs]e agreement
dbcl-1.0 60 0.95 licen database contents licen[cs]e
etalab 60 0.95 licen (?:licen[cs]e ouverte|etalab open licen[cs]e)
oclc-2.0 60 0.95 licen oclc research public licen[cs]e
gfdl 70 0.95 licen gnu fdl licen[cs]e
mit 55 0.9 licen (?:mit x11|x11 mit|expat) licen[cs]e
mit 55 0.9 licen licen[cs]e mit
apache-2.0 75 0.95 licen licen[cs]e apache 2(?: 0)?
apache-2.0 75 0.95 licen spdx licen[cs]e identifier apache 2 0
bsd 55 0.9 licen (?:berkeley software distribution|modified berkeley) licen[cs]e
bsd-2-clause 80 0.95 licen spdx licen[cs]e identifier bsd 2 clause
bsd-3-clause 80 0.95 licen spdx licen[cs]e identifier bsd 3 clause
gpl-2.0 80 0.95 licen spdx licen[cs]e identifier gpl 2 0(?: only| or later)?
gpl-3.0 80 0.95 licen spdx licen[cs]e identifier gpl 3 0(?: only| or later)?
mpl-2.0 80 0.95 licen spdx licen[cs]e identifier mpl 2 0
gnu-all-permissive 70 1.0 medium copying and distribution of this file with or without modification are permitted in any medium
cc-by-sa 90 0.95 bedingungen namensnennung weitergabe unter gleichen bedingungen
cc-by-nc 90 0.95 commerciale attribution pas d utilisation commerciale
cc-by-sa 90 0.95 compartir (?:reconocimiento|atribución) compartir ?igual
reserved 50 0.9 vorbehalten alle rechte vorbehalten
reserved 50 0.9 réservés tous droits réservés
reserved 50 0.9 reservados todos los derechos reservados
copyright 30 0.6 copyright copyright (?:c )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])?
copyright 20 0.5 copyright copyright (?:c|by|holders?)
"""

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
