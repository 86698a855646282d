"""Signatures of licence statements, by the keyword that a text must hold before they are tried.

Each is a label and a pattern in lower case. Their order is their priority: of two signatures that
match the same place, the earlier one stays. A space stands for any white space and for comment
marks after a line break, and ``license`` for both spellings.
"""

from __future__ import annotations

SIGNATURES = {
    "spdx-": [
        # Each identifier of an expression is a detection of its own.
        (name, rf"(?<=spdx-licen[sc]e-identifier:[\t\x20()a-z0-9.+-]{{0,200}}[\t\x20(]){name.replace('.', '[.]')}(?![.+-]?[a-z0-9+])")
        for name in ["mit", "mit-0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0", "mpl-2.0",
                     "gpl-2.0", "gpl-3.0",
                     "gpl-2.0-only", "gpl-2.0-or-later", "gpl-3.0-only", "gpl-3.0-or-later", "lgpl-2.1-only", "lgpl-2.1-or-later",
                     "lgpl-3.0-only", "lgpl-3.0-or-later", "agpl-3.0-only", "agpl-3.0-or-later", "epl-2.0", "bsl-1.1"]],
    "apache": [
        ("apache-2.0", r"apache license,? version 2(?:\.0)?"),
        ("apache-2.0", r"apache(?: software)? license,? v?2(?:\.0)?"),
        ("apache-2.0", r"apache[ -]2(?:\.0)? license"),
        ("apache-2.0", r"(?:licensed|released|available) under (?:the )?apache[ -]v?2(?:\.0)?"),
        ("apache-2.0", r"apache\.org/licenses/license-2\.0"),
        ("apache-1.1", r"apache software license,? (?:version |v)?1\.1"),
        ("apache-1.0", r"apache license,? (?:version |v)?1\.0"),
        ("apache", r"apache(?: software)? license"),
    ],
    "products derived from": [
        ("bsd-3-clause", r"(?:may not|nor the names of its contributors may) be used to endorse or promote products derived from this software"),
    ],
    "mit": [
        ("mit-0", r"mit no attribution(?: license)?"),
        ("mit-0", r"mit-0 license"),
        ("mit", r"(?:the )?mit license"),
        ("mit", r"mit[ -](?:style|like) license"),
        ("mit", r"mit/x11 license"),
        ("mit", r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?mit(?: license)?"),
        ("mit", r"license: ?mit"),
        ("mit or apache-2.0", r"dual[ -]licensed under (?:the )?mit (?:and|or) apache(?:[ -]2\.0)?"),
    ],
    "opensource.org": [
        ("mit", r"opensource\.org/licenses?/mit"),
        ("apache-2.0", r"opensource\.org/licenses?/apache-2\.0"),
        ("bsd-2-clause", r"opensource\.org/licenses?/bsd-2-clause"),
        ("bsd-3-clause", r"opensource\.org/licenses?/bsd-3-clause"),
        ("isc", r"opensource\.org/licenses?/isc"),
        ("gpl-2.0", r"opensource\.org/licenses?/gpl-2\.0"),
        ("gpl-3.0", r"opensource\.org/licenses?/gpl-3\.0"),
    ],
    "permission is hereby": [
        ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
        ("bsl-1.0", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
        ("postgresql", r"permission is hereby granted, without written agreement"),
    ],
    "permission to use": [
        ("isc", r"permission to use, copy, modify,? and/or distribute this software for any purpose with or without fee"),
        ("isc", r"permission to use, copy, modify,? and distribute this software for any purpose with or without fee"),
        ("hpnd", r"permission to use, copy, modify,? and distribute this software and its documentation"),
    ],
    "redistribution and use": [
        ("bsd", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
        ("bsd", r"redistribution and use in source and binary forms"),
    ],
    "bsd": [
        ("0bsd", r"(?:zero-clause bsd|bsd zero[ -]clause)(?: license)?"),
        ("bsd-2-clause", r"bsd[ -](?:2|two)[ -]clause(?: license)?"),
        ("bsd-3-clause", r"bsd[ -](?:3|three)[ -]clause(?: license)?"),
        ("bsd-4-clause", r"bsd[ -](?:4|four)[ -]clause(?: license)?"),
        ("bsd", r"bsd(?:[ -](?:style|like))? license"),
        ("bsd", r"(?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the |a )?bsd(?: license)?"),
    ],
    "2-clause": [("bsd-2-clause", r"2-clause bsd(?: license)?")],
    "3-clause": [("bsd-3-clause", r"3-clause bsd(?: license)?")],
    "simplified bsd": [("bsd-2-clause", r"simplified bsd license")],
    "new bsd": [("bsd-3-clause", r"new bsd license")],
    "modified bsd": [("bsd-3-clause", r"modified bsd license")],
    "original bsd": [("bsd-4-clause", r"original bsd license")],
    "gnu general": [
        ("gpl-2.0-or-later", r"gnu general public license,? (?:version |v)2(?:\.0)?,? or (?:\(at your option\) )?(?:any )?later"),
        ("gpl-3.0-or-later", r"gnu general public license,? (?:version |v)3(?:\.0)?,? or (?:\(at your option\) )?(?:any )?later"),
        ("gpl-2.0-or-later", r"gnu general public license as published by the free software foundation[;,] either version 2"),
        ("gpl-3.0-or-later", r"gnu general public license as published by the free software foundation[;,] either version 3"),
        ("gpl-2.0-only", r"gnu general public license,? (?:version |v)2(?:\.0)? only"),
        ("gpl-2.0-only", r"gnu general public license version 2 as published by the free software foundation"),
        ("gpl-3.0-only", r"gnu general public license,? (?:version |v)3(?:\.0)? only"),
        ("gpl-1.0", r"gnu general public license,? (?:version |v)1(?:\.0)?"),
        ("gpl-2.0", r"gnu general public license,? (?:version |v)2(?:\.0)?"),
        ("gpl-3.0", r"gnu general public license,? (?:version |v)3(?:\.0)?"),
        ("gpl", r"gnu general public license"),
    ],
    "gpl": [
        ("gpl-2.0-or-later", r"gpl[ -]?v?2(?:\.0)?(?:\+| or (?:any )?later)"),
        ("gpl-3.0-or-later", r"gpl[ -]?v?3(?:\.0)?(?:\+| or (?:any )?later)"),
        ("gpl-2.0", r"gpl(?:v2|-2\.0| v2| version 2)(?: license)?"),
        ("gpl-3.0", r"gpl(?:v3|-3\.0| v3| version 3)(?: license)?"),
        ("gpl", r"gpl license"),
        ("gpl", r"gpl[ -]compatible license"),
    ],
    "under the gpl": [("gpl", r"under the gpl(?!,? ?(?:v|version )?[0-9])")],
    "gnu.org": [
        ("gpl-2.0", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
        ("gpl-3.0", r"gnu\.org/licenses/gpl-3\.0"),
        ("gpl", r"gnu\.org/(?:licenses|copyleft)/gpl"),
        ("lgpl", r"gnu\.org/(?:licenses|copyleft)/(?:old-licenses/)?lgpl(?:-[0-9.]*[0-9])?"),
        ("agpl-3.0", r"gnu\.org/licenses/agpl(?:-3\.0)?"),
        ("gfdl", r"gnu\.org/(?:licenses|copyleft)/fdl"),
    ],
    "gnu lesser": [
        ("lgpl-2.1-or-later", r"gnu lesser general public license,? (?:version |v)2\.1,? or (?:\(at your option\) )?(?:any )?later"),
        ("lgpl-2.1-or-later", r"gnu lesser general public license as published by the free software foundation[;,] either version 2\.1"),
        ("lgpl-3.0-or-later", r"gnu lesser general public license as published by the free software foundation[;,] either version 3"),
        ("lgpl-2.1", r"gnu lesser general public license,? (?:version |v)2\.1"),
        ("lgpl-3.0", r"gnu lesser general public license,? (?:version |v)3(?:\.0)?"),
        ("lgpl", r"gnu lesser general public license"),
    ],
    "gnu library": [
        ("lgpl-2.0", r"gnu library general public license,? (?:version |v)2(?:\.0)?"),
        ("lgpl-2.0", r"gnu library general public license"),
    ],
    "lgpl": [
        ("lgpl-2.1-or-later", r"lgpl[ -]?v?2\.1(?:\+| or (?:any )?later)"),
        ("lgpl-3.0-or-later", r"lgpl[ -]?v?3(?:\.0)?(?:\+| or (?:any )?later)"),
        ("lgpl-2.1", r"lgpl(?:v| v|-| version )2\.1"),
        ("lgpl-3.0", r"lgpl(?:v| v|-| version )3(?:\.0)?"),
        ("lgpl", r"lgpl license"),
    ],
    "gnu affero": [
        ("agpl-3.0-or-later", r"gnu affero general public license as published by the free software foundation[;,] either version 3"),
        ("agpl-3.0", r"gnu affero general public license,? (?:version |v)3(?:\.0)?"),
        ("agpl", r"gnu affero general public license"),
    ],
    "agpl": [
        ("agpl-3.0", r"agpl(?:v| v|-| version )3(?:\.0)?"),
        ("agpl", r"agpl license"),
    ],
    "gnu free": [
        ("gfdl-1.3", r"gnu free documentation license,? version 1\.3"),
        ("gfdl-1.2", r"gnu free documentation license,? version 1\.2"),
        ("gfdl", r"gnu free documentation license"),
    ],
    "free software": [
        ("gpl", r"free software[;:,] you can redistribute it and/or modify it under the terms of the gnu"),
        ("copyleft", r"free software[;:,] you can redistribute it"),
    ],
    "mozilla": [
        ("mpl-1.1", r"mozilla public license,? (?:version |v\.? ?)1\.1"),
        ("mpl-2.0", r"mozilla public license,? (?:version |v\.? ?)2\.0"),
        ("mpl-2.0", r"mozilla\.org/mpl/2\.0"),
        ("mpl", r"mozilla public license"),
    ],
    "mpl": [("mpl-2.0", r"mpl[ -]?(?:v )?2\.0"), ("mpl-1.1", r"mpl[ -]?(?:v )?1\.1")],
    "eclipse": [
        ("epl-1.0", r"eclipse public license,? (?:- )?(?:version |v ?)1\.0"),
        ("epl-2.0", r"eclipse public license,? (?:- )?(?:version |v ?)2\.0"),
        ("epl", r"eclipse public license"),
        ("edl-1.0", r"eclipse distribution license"),
    ],
    "common public": [("cpl-1.0", r"common public license(?:,? (?:version |v)1\.0)?"), ("cpal-1.0", r"common public attribution license")],
    "common development": [
        ("cddl-1.1", r"common development and distribution license,? (?:version |v)1\.1"),
        ("cddl", r"common development and distribution license"),
    ],
    "cddl": [("cddl", r"cddl(?:[ -]?(?:v)?1\.[01]| license)")],
    "european union": [("eupl-1.2", r"european union public license,? (?:version |v\.? ?)1\.2"), ("eupl", r"european union public license")],
    "eupl": [("eupl-1.2", r"eupl[ -]?(?:v)?1\.2"), ("eupl", r"eupl license")],
    "artistic": [("artistic-2.0", r"artistic license,? (?:version )?2\.0"), ("artistic", r"artistic license")],
    "same terms as perl": [("artistic or gpl", r"same terms as perl(?: itself)?")],
    "boost": [("bsl-1.0", r"boost software license(?:,? (?:- )?(?:version |v)1\.0)?"), ("bsl-1.0", r"boost\.org/license_1_0")],
    "business source": [("busl-1.1", r"business source license(?:,? (?:version )?1\.1)?")],
    "isc license": [("isc", r"isc license")],
    "zlib": [("zlib", r"zlib(?:/libpng)? license")],
    "as-is": [("zlib", r"as-is['\"]?,? without any express or implied warranty")],
    "unlicense": [("unlicense", r"(?:the )?unlicense license"), ("unlicense", r"unlicense\.org")],
    "free and unencumbered": [("unlicense", r"free and unencumbered software released into the public domain")],
    "open database": [("odbl-1.0", r"open database license(?: \(odbl\))?(?: v?1\.0)?")],
    "opendatacommons.org": [
        ("odbl-1.0", r"opendatacommons\.org/licenses/odbl"),
        ("odc-by-1.0", r"opendatacommons\.org/licenses/by"),
        ("pddl-1.0", r"opendatacommons\.org/licenses/pddl"),
    ],
    "open data commons": [
        ("odc-by-1.0", r"open data commons attribution license"),
        ("pddl-1.0", r"open data commons public domain dedication"),
    ],
    "open government": [("ogl-3.0", r"open government license v?3\.0"), ("ogl", r"open government license")],
    "open font": [("ofl-1.1", r"(?:sil )?open font license(?:,? (?:version |v)?1\.1)?")],
    "academic free": [("afl-3.0", r"academic free license,? (?:version |v\.? ?)3\.0"), ("afl", r"academic free license")],
    "open software": [("osl-3.0", r"open software license,? (?:version |v\.? ?)3\.0"), ("osl", r"open software license")],
    "python software": [("psf-2.0", r"python software foundation license(?: version 2)?")],
    "php license": [("php-3.01", r"php license,? (?:version |v)?3\.01"), ("php", r"php license")],
    "ruby license": [("ruby", r"ruby license")],
    "microsoft": [("ms-pl", r"microsoft public license"), ("ms-rl", r"microsoft reciprocal license")],
    "server side": [("sspl-1.0", r"server side public license(?:,? (?:version |v)1)?")],
    "elastic license": [("elastic-2.0", r"elastic license(?: (?:version |v)?2\.0)"), ("elastic", r"elastic license")],
    "universal permissive": [("upl-1.0", r"universal permissive license(?: v ?1\.0)?")],
    "mulan": [("mulanpsl-2.0", r"mulan (?:psl|permissive software license),? v2"), ("mulanpsl", r"mulan (?:psl|permissive software license)")],
    "cecill": [("cecill-b", r"cecill-b license"), ("cecill-c", r"cecill-c license"), ("cecill", r"cecill license")],
    "openssl": [("openssl", r"openssl license")],
    "postgresql": [("postgresql", r"postgresql license")],
    "do what the fuck": [("wtfpl", r"do what the fuck you want to public license")],
    "wtfpl": [("wtfpl", r"wtfpl(?: license)?")],
    "beer-ware": [("beerware", r"beer-ware license")],
    "llama": [("llama", r"llama (?:[0-9](?:\.[0-9])? )?community license")],
    "openrail": [("openrail", r"openrail(?:-m|\+\+)?(?: license)?")],
    "cc by": [
        ("cc-by-nc-sa", r"cc by[ -]nc[ -]sa(?: [1-4]\.0)?"),
        ("cc-by-nc-nd", r"cc by[ -]nc[ -]nd(?: [1-4]\.0)?"),
        ("cc-by-nc", r"cc by[ -]nc(?: [1-4]\.0)?"),
        ("cc-by-sa", r"cc by[ -]sa(?: [1-4]\.0)?"),
        ("cc-by-nd", r"cc by[ -]nd(?: [1-4]\.0)?"),
        ("cc-by", r"cc by(?: [1-4]\.0)?"),
    ],
    "cc-by": [
        ("cc-by-nc-sa", r"cc-by-nc-sa(?:[ -][1-4]\.0)?"),
        ("cc-by-nc-nd", r"cc-by-nc-nd(?:[ -][1-4]\.0)?"),
        ("cc-by-nc", r"cc-by-nc(?:[ -][1-4]\.0)?"),
        ("cc-by-sa", r"cc-by-sa(?:[ -][1-4]\.0)?"),
        ("cc-by-nd", r"cc-by-nd(?:[ -][1-4]\.0)?"),
        ("cc-by", r"cc-by(?:[ -][1-4]\.0)?"),
    ],
    "cc0": [("cc0-1.0", r"cc0(?: 1\.0| license)?(?: universal)?")],
    "creative commons": [
        ("cc-by-nc-sa", r"creative commons attribution[ -]noncommercial[ -]sharealike(?: [1-4]\.0)?(?: international)?(?: license)?"),
        ("cc-by-nc-nd", r"creative commons attribution[ -]noncommercial[ -]noderiv(?:ative)?s(?: [1-4]\.0)?(?: international)?(?: license)?"),
        ("cc-by-nc", r"creative commons attribution[ -]noncommercial(?: [1-4]\.0)?(?: international)?(?: license)?"),
        ("cc-by-sa", r"creative commons attribution[ -]share[ -]?alike(?: [1-4]\.0)?(?: international)?(?: license)?"),
        ("cc-by-nd", r"creative commons attribution[ -]noderiv(?:ative)?s(?: [1-4]\.0)?(?: international)?(?: license)?"),
        ("cc-by", r"creative commons attribution(?: [1-4]\.0)?(?: international)?(?: license)?"),
        ("cc0-1.0", r"creative commons zero"),
        ("cc", r"creative commons license"),
    ],
    "creativecommons.org": [
        ("cc-by-nc-sa", r"creativecommons\.org/licenses/by-nc-sa/[1-4]\.0"),
        ("cc-by-nc-nd", r"creativecommons\.org/licenses/by-nc-nd/[1-4]\.0"),
        ("cc-by-nc", r"creativecommons\.org/licenses/by-nc/[1-4]\.0"),
        ("cc-by-sa", r"creativecommons\.org/licenses/by-sa/[1-4]\.0"),
        ("cc-by-nd", r"creativecommons\.org/licenses/by-nd/[1-4]\.0"),
        ("cc-by", r"creativecommons\.org/licenses/by/[1-4]\.0"),
        ("cc0-1.0", r"creativecommons\.org/publicdomain/zero"),
        ("public-domain", r"creativecommons\.org/publicdomain/mark"),
    ],
    "public domain": [
        ("public-domain", r"dedicated to the public domain"),
        ("public-domain", r"released into the public domain"),
        ("public-domain", r"placed in(?:to)? the public domain"),
        ("public-domain", r"(?:is|are) in the public domain"),
        ("public-domain", r"public domain dedication"),
        ("public-domain", r"public domain work"),
    ],
    "all rights reserved": [("reserved", r"all rights reserved")],
    "no part of this": [("reserved", r"no part of this (?:publication|book|work|document) may be reproduced")],
    "may not be reproduced": [("reserved", r"may not be reproduced(?:,? distributed)? (?:or [a-z]+ )?without (?:the )?(?:prior )?(?:written )?permission")],
    "proprietary and confidential": [("proprietary", r"proprietary and confidential")],
    "without warranty": [("no-warranty", r"without warranty of any kind")],
}
