"""License notices in texts, found by ordered signatures.

Texts are reduced to lower-case words. A signature is a label, a keyword, a pattern over those words, a priority and
a score. Signatures come from hand-written names, addresses and license sentences (LICENSES); each name also counts
inside an SPDX tag and inside a grant such as "licensed under the ...". The keyword is a part of the pattern that every
match holds. Only documents that hold such a part of some signature are examined, and only with signatures whose keyword
they hold, so this leaves out no match. A detection that lies within another one of the same
or a better priority is suppressed, so a full notice speaks for the shorter names inside it.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Phrases whose places are counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Words that many signatures need, so that few others have to be looked for in every document.
COMMON = ("licen", "gpl", "cc by", "creative commons", "public domain", "bsd", "mpl 1 1", "mpl 2 0")
TAG, SENTENCE, GRANT, ADDRESS, NAME = 0, 0, 1, 2, 3
SCORES = {SENTENCE: 1.0, GRANT: 0.95, ADDRESS: 0.9, NAME: 0.8}
GRANTED = "(?:licensed|released|distributed|published|available|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?"
#: One license a line: label; SPDX id in words; then patterns: names, addresses (@) and license sentences (=).
LICENSES = """
mit; mit; mit licen[cs]e; (?:the )?mit x11 licen[cs]e; expat licen[cs]e; @opensource org licenses mit; =permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0; mit 0; mit no attribution(?: licen[cs]e)?
apache-2.0; apache 2 0; apache (?:software )?licen[cs]e(?: version)?(?: v)? ?2(?: 0)?; apache 2(?: 0)? licen[cs]e; asl 2 0; @apache org licenses license 2 0(?: txt| html)?; =licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-1.1; apache 1 1; apache (?:software )?licen[cs]e(?: version)? 1 1; @apache org licenses license 1 1
gpl-2.0; gpl 2 0(?: only| or later)?; gnu general public licen[cs]e(?: gpl)?(?: version| v)? ?2(?: 0)?; (?:gnu )?gpl ?v ?2(?: 0)?; gpl 2(?: 0)?; @gnu org licenses (?:old licenses )?gpl 2 0(?: html| txt)?; =either version 2 of the license or at your option any later version
gpl-3.0; gpl 3 0(?: only| or later)?; gnu general public licen[cs]e(?: gpl)?(?: version| v)? ?3(?: 0)?; (?:gnu )?gpl ?v ?3(?: 0)?; gpl 3(?: 0)?; @gnu org licenses gpl(?: 3 0)?(?: html| txt)?; =either version 3 of the license or at your option any later version
lgpl-2.1; lgpl 2 1(?: only| or later)?; gnu lesser general public licen[cs]e(?: version| v)? ?2 1; lgpl ?v? ?2 1; @gnu org licenses (?:old licenses )?lgpl 2 1(?: html| txt)?
lgpl-3.0; lgpl 3 0(?: only| or later)?; gnu lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?; lgpl ?v? ?3(?: 0)?; @gnu org licenses lgpl(?: 3 0)?(?: html| txt)?
agpl-3.0; agpl 3 0(?: only| or later)?; gnu affero general public licen[cs]e(?: version| v)?(?: ?3)?(?: 0)?; agpl ?v? ?3(?: 0)?; @gnu org licenses agpl(?: 3 0)?(?: html| txt)?
gfdl; gfdl 1 [123](?: only| or later)?; gnu free documentation licen[cs]e(?: version 1 [123])?; @gnu org licenses fdl(?: 1 [123])?; =permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
bsd-2-clause; bsd 2 clause; (?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e; bsd 2 clause(?: simplified)?(?: licen[cs]e)?; @opensource org licenses bsd 2 clause
bsd-3-clause; bsd 3 clause; (?:new|modified|revised|3 clause|three clause) bsd licen[cs]e; bsd 3 clause(?: new| revised)?(?: licen[cs]e)?; @opensource org licenses bsd 3 clause
bsd-4-clause; bsd 4 clause; (?:original|4 clause|four clause) bsd licen[cs]e; bsd style licen[cs]e with advertising clause
bsd; 0bsd; bsd licen[cs]e; bsd style licen[cs]e; zero clause bsd
bsd-text; none; =redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
isc; isc; isc licen[cs]e; @opensource org licenses isc
isc-text; none; =permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mpl-1.1; mpl 1 1; mozilla public licen[cs]e(?: version| v)? ?1 1; mpl 1 1; @mozilla org mpl mpl 1 1
mpl-2.0; mpl 2 0; mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?; mpl 2 0; @mozilla org mpl 2 0; =this source code form is subject to the terms of the mozilla public license v 2 0
epl-1.0; epl 1 0; eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?; @eclipse org legal epl v10
epl-2.0; epl 2 0; eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?; @eclipse org legal epl (?:v20|2 0)
cddl-1.0; cddl 1 [01]; common development and distribution licen[cs]e(?: cddl)?(?: version)?(?: 1 [01])?; @opensource org licenses cddl 1 0
cpl-1.0; cpl 1 0; common public licen[cs]e(?: version)?(?: 1 0)?
artistic-1.0; artistic 1 0(?: perl)?; (?:the )?(?:perl )?artistic licen[cs]e(?: 1 0)?
artistic-2.0; artistic 2 0; artistic licen[cs]e(?: version)? 2 0; @opensource org licenses artistic license 2 0
zlib; zlib; zlib(?: libpng)? licen[cs]e; @zlib net zlib license
zlib-text; none; =this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages
bsl-1.0; bsl 1 0; boost software licen[cs]e(?: version)?(?: 1 0)?; @boost org license 1 0 txt
unlicense; unlicense; the unlicen[cs]e; @unlicense org; =this is free and unencumbered software released into the public domain
wtfpl; wtfpl; do what the f\\S+ you want to public licen[cs]e
cc0; cc0 1 0; cc0(?: 1 0)?(?: universal)?; creative commons zero; @creativecommons org publicdomain zero 1 0
cc-by; cc by [1-4] [05]; cc by(?: [1-4] [05])?; creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?; @creativecommons org licenses by [1-4] [05]
cc-by-sa; cc by sa [1-4] [05]; cc by sa(?: [1-4] [05])?; creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?; @creativecommons org licenses by sa [1-4] [05]
cc-by-nc; cc by nc [1-4] [05]; cc by nc(?: [1-4] [05])?; creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?; @creativecommons org licenses by nc [1-4] [05]
cc-by-nd; cc by nd [1-4] [05]; cc by nd(?: [1-4] [05])?; creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?; @creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa; cc by nc sa [1-4] [05]; cc by nc sa(?: [1-4] [05])?; creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?; @creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd; cc by nc nd [1-4] [05]; cc by nc nd(?: [1-4] [05])?; creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?; @creativecommons org licenses by nc nd [1-4] [05]
public-domain; none; (?:dedicated to|placed in|released into|released to|in) the public domain; public domain dedication
odbl-1.0; odbl 1 0; open database licen[cs]e(?: odbl)?(?: v)?(?: ?1 0)?; @opendatacommons org licenses odbl
odc-by-1.0; odc by 1 0; open data commons attribution licen[cs]e; @opendatacommons org licenses by
pddl-1.0; pddl 1 0; (?:open data commons )?public domain dedication and licen[cs]e; @opendatacommons org licenses pddl
ofl-1.1; ofl 1 1; sil open font licen[cs]e(?: version)?(?: 1 1)?; @scripts sil org ofl
ogl-3.0; ogl uk [123] 0; open government licen[cs]e(?: v)?(?: ?[123] 0)?; @nationalarchives gov uk doc open government licence
eupl-1.2; eupl 1 [012]; european union public licen[cs]e(?: v)?(?: ?1 [012])?; eupl(?: 1 [012])? licen[cs]e
ms-pl; ms pl; microsoft public licen[cs]e(?: ms pl)?
ms-rl; ms rl; microsoft reciprocal licen[cs]e(?: ms rl)?
psf-2.0; psf 2 0|python 2 0; python software foundation licen[cs]e(?: version 2)?; psf licen[cs]e(?: agreement)?
php-3.01; php 3 01; php licen[cs]e(?: version)?(?: 3 01)?; @php net license 3 01 txt
ruby; ruby; ruby licen[cs]e; same terms as ruby
openssl; openssl; openssl licen[cs]e; dual openssl ssleay licen[cs]e
postgresql; postgresql; postgresql licen[cs]e
w3c; w3c; w3c software (?:notice and )?licen[cs]e; @w3 org consortium legal
ncsa; ncsa; (?:university of illinois )?ncsa open source licen[cs]e
upl-1.0; upl 1 0; universal permissive licen[cs]e(?: version)?(?: 1 0)?
bsl-1.1; busl 1 1; business source licen[cs]e(?: version)?(?: 1 1)?
sspl-1.0; sspl 1 0; server side public licen[cs]e(?: version)?(?: 1)?
elastic-2.0; elastic 2 0; elastic licen[cs]e(?: version)?(?: 2 0)?
afl-3.0; afl [123] [012]; academic free licen[cs]e(?: version| v)?(?: ?[123] [012])?; @opensource org licenses afl 3 0
apsl-2.0; apsl [12] [012]; apple public source licen[cs]e(?: version)?(?: [12] [012])?; @opensource apple com license apsl
beerware; beerware; beer ?ware licen[cs]e; =if we meet some day and you think this stuff is worth it you can buy me a beer in return
blueoak-1.0.0; blueoak 1 0 0; blue oak model licen[cs]e(?: 1 0 0)?; @blueoakcouncil org license 1 0 0
cecill-2.1; cecill [12] [01]; cecill(?: free software)? licen[cs]e(?: agreement)?(?: version)?(?: [12] [01])?; @cecill info licences
cdla; cdla (?:permissive|sharing) [12] 0; community data licen[cs]e agreement(?: permissive| sharing)?; @cdla dev
cern-ohl; cern ohl [psw] 2 0; cern open hardware licen[cs]e(?: version)?(?: 2)?; @ohwr org cernohl
curl; curl; curl licen[cs]e; @curl se docs copyright html
ecl-2.0; ecl 2 0; educational community licen[cs]e(?: version)?(?: 2 0)?; @opensource org licenses ecl 2 0
etalab-2.0; etalab 2 0; licen[cs]e ouverte(?: etalab)?; @etalab gouv fr licence ouverte
free-art; lal 1 [23]; free art licen[cs]e(?: 1 [23])?; licen[cs]e art libre; @artlibre org licence
freetype; ftl; freetype(?: project)? licen[cs]e; =portions of this software are copyright the freetype project
hpnd; hpnd; historical permission notice and disclaimer; =permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
ibm-1.0; ipl 1 0; ibm public licen[cs]e(?: version)?(?: 1 0)?; @opensource org licenses ipl 1 0
icu; icu; icu licen[cs]e; @source icu project org repos icu
ijg; ijg; independent jpeg group(?: s)? licen[cs]e; =this software is based in part on the work of the independent jpeg group
imagemagick; imagemagick; imagemagick licen[cs]e; @imagemagick org script license php
json; json; json licen[cs]e; @json org license html; =the software shall be used for good not evil
libpng; libpng 2 0; libpng licen[cs]e(?: version)?(?: 2)?; png reference library licen[cs]e; @libpng org pub png src libpng license txt
lppl-1.3; lppl 1 [0123]; latex project public licen[cs]e(?: version)?(?: 1 [0123])?; @latex project org lppl
mulan-2.0; mulanpsl [12] 0; mulan permissive software licen[cs]e(?: version| v)?(?: ?[12])?; @license coscl org cn mulanpsl2
nasa-1.3; nasa 1 3; nasa open source agreement(?: version)?(?: 1 3)?; @opensource org licenses nasa 1 3
openldap; oldap 2 [0-8]; openldap public licen[cs]e(?: version)?(?: 2 [0-8])?; @openldap org software release license html
osl-3.0; osl [123] [01]; open software licen[cs]e(?: version| v)?(?: ?[123] [01])?; @opensource org licenses osl 3 0
polyform; polyform (?:noncommercial|small business) 1 0 0; polyform (?:noncommercial|small business|shield|strict) licen[cs]e; @polyformproject org licenses
qpl-1.0; qpl 1 0; q public licen[cs]e(?: version)?(?: 1 0)?; @opensource org licenses qpl 1 0
rpl-1.5; rpl 1 [15]; reciprocal public licen[cs]e(?: version)?(?: 1 [15])?; @opensource org licenses rpl 1 5
sleepycat; sleepycat; sleepycat(?: public)? licen[cs]e; berkeley db licen[cs]e; @opensource org licenses sleepycat
unicode; unicode 3 0|unicode dfs 2016; unicode licen[cs]e(?: agreement)?(?: v3)?; @unicode org license txt; @unicode org copyright html
vim; vim; vim licen[cs]e; @vimhelp org uganda txt html
x11; x11; x11 licen[cs]e; x consortium licen[cs]e; @xfree86 org current license
zope-2.1; zpl [12] [01]; zope public licen[cs]e(?: version)?(?: [12] [01])?; @opensource org licenses zpl 2 1
commons-clause; none; commons clause(?: licen[cs]e)? condition; @commonsclause com
hippocratic; hippocratic 2 1; hippocratic licen[cs]e(?: version)?(?: [123] [01])?; @firstdonoharm dev
llama; none; llama(?: [234])?(?: [123])? community licen[cs]e(?: agreement)?; @ai meta com llama license
openrail; none; (?:creativeml )?open ?rail(?: \\+\\+)?(?: m)? licen[cs]e
gpl; none; gnu general public licen[cs]e; gnu gpl; (?:the )?gpl licen[cs]e
lgpl; none; gnu (?:lesser|library) general public licen[cs]e; lgpl licen[cs]e
apache; none; apache licen[cs]e
proprietary; none; all rights reserved (?:no|without) licen[cs]e; proprietary licen[cs]e; end user licen[cs]e agreement
"""


def needed(pattern: str) -> list[str]:
    """The parts of a pattern that every match holds as they stand. Groups, choices and optional characters are none."""
    while (outer := re.sub(r"\(\?:[^()]*\)\??", "\n", pattern)) != pattern:
        pattern = outer
    return [part for part in re.sub(r"\[[^]]*\]\??|\\.\+?|.\?", "\n", pattern).split("\n") if part.strip()]


def _keyword(pattern: str) -> str:
    """The needed part that says most, apart from the word license."""
    return max(needed(pattern), key=lambda part: len(part.replace("licen", "").strip()))


def signatures() -> list[tuple[str, str, str, int, float]]:
    """All signatures as (label, keyword, pattern, priority, score)."""
    made = []
    for row in LICENSES.strip().split("\n"):
        label, spdx, *patterns = row.split("; ")
        if spdx != "none":
            tag = f"spdx licen[cs]e identifier (?:{spdx})"
            made.append((label, _keyword(tag), tag, TAG, 1.0))
        for pattern in patterns:
            kind = {"@": ADDRESS, "=": SENTENCE}.get(pattern[0], NAME)
            pattern = pattern.lstrip("@=")
            made.append((label, _keyword(pattern), pattern, kind, SCORES[kind]))
            if kind == NAME:
                made.append((label, _keyword(pattern), GRANTED + f"(?:{pattern})", GRANT, SCORES[GRANT]))
    return made


def gates() -> list[str]:
    """Words of which every text with a notice holds one: a common word that a signature needs, else its keyword."""
    found = set()
    for _, keyword, pattern, priority, _ in signatures():
        if priority != GRANT:  # a grant holds a name, which is a signature itself
            parts = needed(pattern)
            found.add(next((word for word in COMMON if any(word in part for part in parts)), keyword))
    return sorted(found | {next(word for word in COMMON if word in phrase) for phrase in PHRASES})


def _places(padded: Column, pattern: Column, tag: Column) -> Column:
    """First and last word of every match of a pattern over blank-separated words, as sortable structs."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    blanks = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    parts = F.arrays_zip(
        F.transform(F.split(padded, whole, -1), blanks).alias("before"),
        F.transform(F.regexp_extract_all(padded, whole, F.lit(0)), blanks).alias("inside"),
    )
    place = F.struct(F.lit(0).alias("start"), F.lit(0).alias("before_end"), tag.alias("rule"))
    start = F.struct(F.lit(-1).alias("at"), F.array_remove(F.array(place), place).alias("found"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + part["before"]
        last = first + part["inside"]
        # Longer matches sort first among those that begin together.
        here = F.array(F.struct(first.alias("start"), (-last).alias("before_end"), tag.alias("rule")))
        return F.struct(
            F.coalesce(last, first).alias("at"),
            F.when(part["inside"].isNull(), state["found"]).otherwise(F.concat(state["found"], here)).alias("found"),
        )

    return F.aggregate(parts, start, add, lambda state: state["found"])


def _detections(padded: Column) -> Column:
    """Detections that no other one suppresses, as structs of label, first_word, last_word and score."""
    rules = F.array(
        *[
            F.struct(
                F.lit(priority).alias("priority"),
                F.lit(-score).alias("inverse_score"),
                F.lit(label).alias("label"),
                F.lit(keyword).alias("keyword"),
                F.lit(pattern).alias("pattern"),
            )
            for label, keyword, pattern, priority, score in signatures()
        ]
    )
    near = F.filter(rules, lambda rule: F.contains(padded, rule["keyword"]))
    found = F.array_sort(F.flatten(F.transform(near, lambda rule: _places(padded, rule["pattern"], rule))))
    nothing = F.struct(
        F.lit("").alias("label"), F.lit(0).alias("first_word"), F.lit(0).alias("last_word"), F.lit(0.0).alias("score")
    )
    start = F.struct(
        F.array(*[F.lit(-1)] * (NAME + 1)).alias("ends"), F.array_remove(F.array(nothing), nothing).alias("kept")
    )

    def resolve(state: Column, place: Column) -> Column:
        last, priority = -place["before_end"], place["rule"]["priority"]
        inside = F.exists(F.slice(state["ends"], F.lit(1), priority + 1), lambda end: end >= last)
        here = F.struct(
            place["rule"]["label"].alias("label"),
            place["start"].alias("first_word"),
            last.alias("last_word"),
            (-place["rule"]["inverse_score"]).alias("score"),
        )
        ends = F.transform(state["ends"], lambda end, i: F.when(i == priority, F.greatest(end, last)).otherwise(end))
        return F.when(inside, state).otherwise(
            F.struct(ends.alias("ends"), F.concat(state["kept"], F.array(here)).alias("kept"))
        )

    return F.aggregate(found, start, resolve, lambda state: state["kept"])


def license_notices(docs: DataFrame) -> DataFrame:
    """License notices of every whole text.

    Returns doc_id, n_words, n_phrases (places of the PHRASES), first_word and last_word (where the first and the last
    of them begins, else null), phrase_labels, and detections (label, first_word, last_word, score; words count from
    0). A null or empty text has no words and no notices. Rows are judged one by one, so repeated rows and null
    ids stay as they are.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS, " "))
    blanks = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    gated = reduce(or_, [F.contains("words", F.lit(gate)) for gate in gates()])
    padded = F.when(gated, F.concat(F.lit(" "), "words", F.lit(" ")))
    phrase = F.lit("(?<= )(?:" + "|".join(PHRASES) + ")(?= )")
    rows = docs.select("doc_id", words.alias("words"))
    rows = rows.select(
        "doc_id", F.when(F.col("words") == "", 0).otherwise(blanks(F.col("words")) + 1).alias("n_words"), padded.alias("p")
    )
    rows = rows.withColumn("phrases", F.regexp_extract_all("p", phrase, F.lit(0)))
    rows = rows.withColumn("parts", F.when(F.array_size("phrases") > 0, F.split("p", phrase, -1)))
    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    after = blanks(F.element_at("parts", -1)) + blanks(F.element_at("phrases", -1))
    return rows.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce(F.array_size("phrases"), F.lit(0)).cast("long").alias("n_phrases"),
        (blanks(F.col("parts")[0]) - 1).cast("long").alias("first_word"),
        F.when(F.array_size("parts") > 0, F.col("n_words") - after).cast("long").alias("last_word"),
        F.coalesce(F.transform(F.array_distinct("phrases"), lambda x: labels[x]), F.array().cast("array<string>")).alias(
            "phrase_labels"
        ),
        F.coalesce(
            F.when(F.col("p").isNotNull(), _detections(F.col("p"))),
            F.array().cast("array<struct<label:string,first_word:int,last_word:int,score:double>>"),
        ).alias("detections"),
    )
