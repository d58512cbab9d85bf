"""The default catalogue for licence scans, labelled with SPDX identifiers."""

from __future__ import annotations

from itertools import batched
from typing import NamedTuple


class License(NamedTuple):
    """One variant of a licence: its full text, its standard header or a one-sentence notice."""

    identifier: str
    text: str


class LicenseDigest(NamedTuple):
    """The prefix, length and SHA-256 of a licence variant's canonical text, used for matching."""

    identifier: str
    opening: str
    length: int
    digest: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This {what} is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""

# Published texts of short licences, and standard headers of long ones.
FULL_TEXTS = (
    License("MIT", _MIT),
    License("MIT", "MIT License" + _MIT),
    License("MIT", "The MIT License (MIT)" + _MIT),
    License("ISC", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    License("0BSD", _ISC_GRANT + _ISC_DISCLAIMER),
    License("BSD-2-Clause", _BSD_TWO_CLAUSES + _BSD_DISCLAIMER),
    License("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    License("Apache-2.0", _APACHE_HEADER),
    License("MPL-2.0", _MOZILLA_HEADER),
    *(
        License(
            f"{base_id}-or-later",
            _GNU_HEADER.format(what=subject, name=name, version=version),
        )
        for subject in ("program", "library")
        for base_id, name, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
    ),
)

# Precomputed ``licenses.to_license_digest`` output for the published texts of long licences. Where
# an identifier appears twice, the second entry omits the appendix on how to apply the terms.
_LONG_TEXT_DIGEST_DATA = """
Apache-2.0 apachelicens 8273
    f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2
Apache-2.0 apachelicens 7428
    e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa
Artistic-1.0-Perl theartisticl 4832
    5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a
CC0-1.0 creativecomm 5602
    d9bede14bc6733252a6af0f8346469b64bd8b813a3c2c22eef6459a3ab2ecf51
GFDL-1.2-only gnufreedocum 16249
    cd3acedd4940ef593ce5d3002c8ef729f6425058e4104bb97cbf29bfe09a17bb
GFDL-1.3-only gnufreedocum 18264
    1f552edbe2aa4449116089e69b6a89d22462cfdfed2750ff7ee55555adf6279d
GPL-2.0-only gnugeneralpu 14120
    7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68
GPL-2.0-only gnugeneralpu 11957
    f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017
GPL-3.0-only gnugeneralpu 27567
    1def5bbe97ad0106c4ae9547fb685c957ee96de7d0f0f2d921eb952b6f9cb8c6
GPL-3.0-only gnugeneralpu 25572
    de75234636f38f1278e1f4c1f0f736eadb7176ac0ff657cc3c7e2fe41247e9f3
LGPL-2.1-only gnulessergen 20731
    1f4ad5d5931aa47650920fd90c39b54d5bd81c41ba219352a373a87e0117556c
LGPL-2.1-only gnulessergen 19266
    0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9
LGPL-3.0-only gnulessergen 5854
    a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98
MPL-1.1 mozillapubli 18645
    53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3
MPL-2.0 mozillapubli 11894
    e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363
"""

LONG_TEXT_DIGESTS = tuple(
    LicenseDigest(identifier, prefix, int(length), digest)
    for identifier, prefix, length, digest in batched(_LONG_TEXT_DIGEST_DATA.split(), 4)
)

# Licence names as they appear in one-sentence notices.
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "GPL-2.0-only": "the GNU General Public License, version 2",
    "GPL-3.0-only": "the GNU General Public License, version 3",
    "LGPL-2.1-only": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0-only": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0-only": "the GNU Affero General Public License, version 3",
    "Unlicense": "the Unlicense",
    "CC0-1.0": "CC0 1.0",
    **{
        f"CC-{terms}-{version}": f"CC {terms} {version}"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}

NOTICES = (
    *(
        License(identifier, f"{subject} {verb} under {name}.")
        for identifier, name in LICENSE_NAMES.items()
        for subject in (
            "",
            "This work is",
            "This project is",
            "This software is",
            "This file is",
        )
        for verb in ("licensed", "released", "distributed")
    ),
    *(
        License(identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in sorted(
            {*LICENSE_NAMES, *(entry.identifier for entry in FULL_TEXTS)}
        )
    ),
    License("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

KNOWN_LICENSES = (*FULL_TEXTS, *LONG_TEXT_DIGESTS, *NOTICES)
