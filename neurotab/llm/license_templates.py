"""Default templates for license detection: standard notices and headers, and the full text of short licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. `license` is the SPDX identifier, if there is one."""

    license: str
    text: str


# A one-line notice is one of these prefixes followed by a license name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "under the terms of",
)
# Creative Commons license names by condition code, and the jurisdiction label of each version.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _creative_commons_names(code: str, version: str) -> tuple[str, ...]:
    conditions = (
        CC_CONDITIONS[code]
        if version == "4.0"
        else CC_CONDITIONS[code].replace("NoDerivatives", "NoDerivs")
    )
    title = f"a Creative Commons {conditions} {version}"
    return (
        f"CC {code} {version}",
        f"{title} License",
        f"{title} {CC_VERSIONS[version]} License",
    )


LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    **{
        f"CC-{code}-{version}": _creative_commons_names(code, version)
        for code in CC_CONDITIONS
        for version in CC_VERSIONS
    },
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-2.0": ("the GNU Lesser General Public License, version 2", "the GNU LGPL v2"),
    "LGPL-2.1": (
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL v2.1",
    ),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}
# Pages often state their license only by linking to its published text.
LICENSE_URLS = {
    **{
        f"CC-{code}-{version}": f"creativecommons.org/licenses/{code.lower()}/{version}"
        for code in CC_CONDITIONS
        for version in CC_VERSIONS
    },
    **{
        spdx: f"gnu.org/licenses/{spdx.lower()}"
        for spdx in LICENSE_NAMES
        if "GPL" in spdx
    },
    **{
        spdx: f"opensource.org/licenses/{spdx}"
        for spdx in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")
    },
    "Apache-2.0": "apache.org/licenses/LICENSE-2.0",
    "CC0-1.0": "creativecommons.org/publicdomain/zero/1.0",
    "MPL-1.1": "mozilla.org/MPL/1.1",
    "MPL-2.0": "mozilla.org/MPL/2.0",
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    LicenseTemplate("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_TERMS}"),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_ENDORSEMENT} {_BSD_TERMS}"),
    LicenseTemplate("BSD-3-Clause", _BSD_ENDORSEMENT),
    LicenseTemplate("GPL-2.0", _GNU_HEADER.format("General", 2)),
    LicenseTemplate("GPL-3.0", _GNU_HEADER.format("General", 3)),
    LicenseTemplate("ISC", f"{_ISC_GRANT} {_ISC_TERMS}"),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("LGPL-2.0", _GNU_HEADER.format("Library General", 2)),
    LicenseTemplate("LGPL-2.1", _GNU_HEADER.format("Lesser General", 2.1)),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    LicenseTemplate("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MPL-2.0", _MPL_HEADER),
    LicenseTemplate("Unlicense", _UNLICENSE_GRANT),
    *(LicenseTemplate(spdx, url) for spdx, url in LICENSE_URLS.items()),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx, f"{prefix} {name}")
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
)
