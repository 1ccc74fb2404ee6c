"""Templates for the licence scan, by SPDX identifier: full texts, file headers and one-line notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. To match, a passage must contain every word bigram of ``required``."""

    license: str
    text: str
    required: str = ""


# The public texts and standard headers of common licences, without their copyright lines.
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _MIT_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS")
UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law.
""" + _MIT_DISCLAIMER.format("AUTHORS")
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program.
"""

# The GNU and Creative Commons families: abbreviation, name and versions.
GNU_LICENSES = [
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
]
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "This work is licensed under {}",
    "This project is licensed under the terms of {}",
)


def default_templates() -> list[LicenseTemplate]:
    """Build the default templates: each licence's text or header, plus notices for each of its aliases.

    Notices differ in little but the licence name, so the name is their required phrase.
    """
    templates = [
        ("MIT", MIT),
        ("Unlicense", UNLICENSE),
        ("ISC", ISC),
        ("BSD-2-Clause", _BSD.format("")),
        ("BSD-3-Clause", _BSD.format(_NO_ENDORSEMENT)),
        ("Apache-2.0", APACHE_HEADER),
        ("MPL-2.0", MOZILLA_HEADER),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    names = {
        "MIT": ["the MIT License"],
        "Unlicense": ["the Unlicense"],
        "ISC": ["the ISC License"],
        "BSD-2-Clause": ["the BSD 2-Clause License"],
        "BSD-3-Clause": ["the BSD 3-Clause License"],
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
        "MPL-2.0": ["the Mozilla Public License 2.0"],
        "CC0-1.0": ["CC0 1.0"],
    }
    for abbr, name, versions in GNU_LICENSES:
        for version in versions:
            templates.append(
                (f"{abbr}-{version}", _GNU_HEADER.format(name=name, version=version))
            )
            names[f"{abbr}-{version}"] = [
                f"the {name}, version {version}",
                f"the {abbr} {version}",
            ]
    for abbr in CREATIVE_COMMONS_LICENSES:
        name = "-".join(CREATIVE_COMMONS_TERMS[term] for term in abbr.split("-"))
        for version in CREATIVE_COMMONS_VERSIONS:
            names[f"CC-{abbr}-{version}"] = [
                f"CC {abbr} {version}",
                f"a Creative Commons {name} {version} License",
            ]
    for spdx_id, aliases in names.items():
        templates.append(
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"Identifier: {spdx_id}")
        )
        templates += [
            (spdx_id, notice.format(name), name)
            for name in aliases
            for notice in NOTICE_TEMPLATES
        ]
    return [LicenseTemplate(*fields) for fields in templates]
