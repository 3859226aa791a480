"""Sentences of public software and content licences, and the rules made of them.

Sentences are written as they read after normalising: lower case, every run of
other characters than a-z and 0-9 as one blank, a plus sign as "or later", and
without what ``SLOTS`` takes out, such as the names of holders.
"""

import re

#: What may differ between copies of one sentence, and is taken out before it is looked up.
SLOTS = "|".join([
    r"^(?:[a-z0-9]+ ){1,6}?is free software (?=you can redistribute )",
    r"^(?:this|the) [a-z]+ is (?=(?:licensed|released|distributed) under )",
    r"(?<=^neither the name of ).{1,200}? (?=nor the names of )",
    r"(?<= nor the names of )(?:its|the|their|any|other) (?=contributors )",
    r"(?<=^permission to use copy modify and )or (?=distribute )",
    r"^[0-9a-c] (?=redistributions |neither the name )",
])

#: Known sentence -> its identifier.
SENTENCES = {
    # MIT, ISC, BSD and zlib texts
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of nor the names of contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "altered source versions must be plainly marked as such and must not be misrepresented as being the original software": "zlib-altered",
    "this notice may not be removed or altered from any source distribution": "zlib-notice",
    # Headers and titles
    "licensed under the apache license version 2 0 the license": "apache-2-header",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-2-title",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-header",
    "mozilla public license version 2 0": "mpl-2-title",
    "boost software license version 1 0 august 17th 2003": "boost-title",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "how to apply these terms to your new programs": "gnu-how-to-apply",
    "how to apply these terms to your new libraries": "gnu-how-to-apply",
}

#: (licence, identifiers that must follow one another), the more specific rules first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-altered", "zlib-notice"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("MPL-2.0", ["mpl-2-header"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("BSL-1.0", ["boost-title"]),
    ("Unlicense", ["unlicense-grant"]),
]

#: GNU licences: SPDX name, full name, version and date in the title.
GNU = [
    ("GPL-2.0", "gnu general public license", "2", "june 1991"),
    ("GPL-3.0", "gnu general public license", "3", "29 june 2007"),
    ("LGPL-2.1", "gnu lesser general public license", "2 1", "february 1999"),
    ("LGPL-3.0", "gnu lesser general public license", "3", "29 june 2007"),
    ("AGPL-3.0", "gnu affero general public license", "3", "19 november 2007"),
]

#: How short statements name a licence after "licensed under", "released under" or "distributed under".
NAMED = {
    "the mit license": "MIT",
    "the isc license": "ISC",
    "the bsd 2 clause license": "BSD-2-Clause",
    "the bsd 3 clause license": "BSD-3-Clause",
    "the apache license version 2 0": "Apache-2.0",
    "the apache license 2 0": "Apache-2.0",
    "the mozilla public license version 2 0": "MPL-2.0",
    "the boost software license version 1 0": "BSL-1.0",
    "cc by 4 0": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "a creative commons attribution 4 0 international license": "CC-BY-4.0",
    "a creative commons attribution sharealike 4 0 international license": "CC-BY-SA-4.0",
    "a creative commons attribution noncommercial 4 0 international license": "CC-BY-NC-4.0",
}

#: Licences, and a common choice of two, that "SPDX-License-Identifier" lines may name.
TAGGED = ["0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
          "EPL-2.0", "ISC", "MIT", "MPL-2.0", "Unlicense", "Zlib", "MIT OR Apache-2.0", "Apache-2.0 OR MIT"]


def _add(sentence: str, identifier: str, licence: str) -> None:
    """A sentence that tells the licence by itself."""
    SENTENCES[sentence] = identifier
    if (licence, [identifier]) not in RULES:
        RULES.append((licence, [identifier]))


for _name, _full, _version, _date in GNU:
    _family = _name.split("-")[0].lower()
    _terms = f"you can redistribute it and or modify it under the terms of the {_full}"
    _published = "as published by the free software foundation"
    _later = f"either version {_version} of the license or at your option any later version"
    _number = _version.replace(" ", ".")
    _title, _whole, _open, _or_later = f"{_family}-{_number}-title", f"{_family}-{_number}-later-terms", f"{_family}-terms", f"version-{_number}-or-later"
    SENTENCES |= {f"{_full} version {_version} {_date}": _title, f"{_terms} {_published} {_later}": _whole,
                  f"{_terms} {_published}": _open, _later: _or_later}
    RULES += [  # a licence's own text ends with a sample of the header, which isn't another licence
        (f"{_name}-only", ["gnu-how-to-apply", _whole]), (f"{_name}-only", ["gnu-how-to-apply", _open, _or_later]),
        (f"{_name}-or-later", [_whole]), (f"{_name}-or-later", [_open, _or_later]), (f"{_name}-only", [_title])]
    for _sentence in (f"{_terms} version {_version} {_published}", f"{_terms} {_published} version {_version} of the license",
                      f"licensed under the {_full} version {_version}", f"spdx license identifier {_family} {_name.split('-')[1].replace('.', ' ')}",
                      f"spdx license identifier {_family} {_name.split('-')[1].replace('.', ' ')} only"):
        _add(_sentence, f"{_family}-{_number}-only", f"{_name}-only")
    _add(f"spdx license identifier {_family} {_name.split('-')[1].replace('.', ' ')} or later", f"{_family}-{_number}-or-later", f"{_name}-or-later")

for _phrase, _name in NAMED.items():
    for _verb in ("licensed", "released", "distributed"):
        _add(f"{_verb} under {_phrase}", f"{_name.lower()}-named", _name)

for _name in TAGGED:
    _add("spdx license identifier " + re.sub("[^a-z0-9]+", " ", _name.lower()), f"{_name.lower().replace(' ', '-')}-tag", _name)
