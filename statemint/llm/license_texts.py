"""Known licence texts and the one-line notices that name a licence."""

from __future__ import annotations

import csv
from importlib.resources import files

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Whole licence texts without title and copyright line, by SPDX identifier.
FULL_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        f"substantial portions of the Software. {_AS_IS}"
    ),
    "ISC": (
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. "
        f"{_ISC_AS_IS}"
    ),
    "0BSD": f"{_ISC_GRANT}. {_ISC_AS_IS}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_AS_IS}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_AS_IS}",
}

# Names in use for each licence, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
}

# Sentences that place a work under a licence.
NOTICES = [
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
    "This work is licensed under {}", "This work is licensed under the {}",
    "This software is licensed under the {}", "This project is licensed under the {}",
    "This file is distributed under the {}", "Distributed under the {}", "SPDX-License-Identifier: {}",
]

# Paragraphs of the short licences that no other licence here has.
PARAGRAPHS = [
    ("MIT", FULL_TEXTS["MIT"].partition(" The above copyright")[0]),
    ("ISC", FULL_TEXTS["ISC"].partition(" THE SOFTWARE")[0]),
    ("0BSD", f"{_ISC_GRANT}."),
    ("BSD-3-Clause", _BSD_NAMES),
]

_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License")'
_APACHE_USE = f"{_APACHE}; you may not use this file except in compliance with the License."
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at {}://mozilla.org/MPL/2.0/."
)
_GNU = (
    "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
    "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
# Headers that the licences recommend for source files.
HEADERS = [
    ("Apache-2.0", _APACHE), ("Apache-2.0", _APACHE_USE), ("Apache-2.0", f"{_APACHE_USE} You may obtain a copy of the License at"),
    ("MPL-2.0", _MPL.format("http")), ("MPL-2.0", _MPL.format("https")),
    *(
        (license_id, _GNU.format(work, kind, version))
        for license_id, kind, version in [
            ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
            ("AGPL-3.0", "Affero ", "3"),
        ]
        for work in ("This program", "This library", "This software", "This file")
    ),
]


def long_text_digests() -> list[tuple[str, str, str]]:
    """(digest, licence, kind) of long licences: their whole canonical texts and the paragraphs only they have."""
    with files(__package__).joinpath("license_digests.csv").open(encoding="utf-8") as rows:
        return [(row["digest"], row["license"], row["kind"]) for row in csv.DictReader(rows)]


def known_texts() -> list[tuple[str, str, str]]:
    """(licence, kind, text): every full text, paragraph and header, and every notice with every name."""
    full = [(name, "text", text) for name, text in FULL_TEXTS.items()]
    full += [(name, "paragraph", text) for name, text in PARAGRAPHS] + [(name, "header", text) for name, text in HEADERS]
    return full + [
        (license_id, "notice", notice.format(name))
        for license_id, names in NAMES.items() for name in names for notice in NOTICES
    ]
