"""Texts and standard notices of common licenses, keyed by SPDX identifier."""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC,
    "MIT": _MIT,
}

# Precomputed `licenses.catalog_digests` output for the published texts of long licenses. A second
# digest covers the text up to "END OF TERMS AND CONDITIONS", as projects often omit the appendix.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188"),
    (
        "GFDL-1.2-only",
        "091d3d8b9fecc67ae1858f4c2d21c09ef1757c90b3919f795c6e8ff6e83f8019",
    ),
    (
        "GFDL-1.3-only",
        "02c039ff6013ec01dc618dc26d1a2106e605e7a23bdcda805cc1b3543d57ba83",
    ),
    (
        "GPL-1.0-only",
        "d7498458a581be1ab5070a941c489e87f63108ce934675e0120c235f88fcada0",
    ),
    (
        "GPL-1.0-only",
        "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa",
    ),
    (
        "GPL-2.0-only",
        "c84a18dc89c97e4459ec2ad0f726ea3447ad04c5d1ba5a621a1dcbb5a1ce4f4e",
    ),
    (
        "GPL-2.0-only",
        "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    ),
    (
        "GPL-3.0-only",
        "a95b7955332b6dcabb113c9608b12c6d0554296f8dc4bfd5482a0247d14bcf32",
    ),
    (
        "GPL-3.0-only",
        "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d",
    ),
    (
        "LGPL-2.0-only",
        "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6",
    ),
    (
        "LGPL-2.0-only",
        "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    ),
    (
        "LGPL-2.1-only",
        "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f",
    ),
    (
        "LGPL-2.1-only",
        "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
    ),
    (
        "LGPL-3.0-only",
        "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    ),
    ("MPL-1.1", "8adcd43e7a5fd04c94308e3e7d7fdd1327ccbfaa9b0ebba97fe1d359f198f574"),
    ("MPL-2.0", "b203b68ce18fc8813145291e137d23b974d9d04de13b0366be0bb4431a2d1cb1"),
)

# Names used for each license in titles and one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}

# Common prefixes of one-line license notices.
_DECLARATION_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
)


def known_license_texts() -> list[tuple[str, str]]:
    """Return every known license text and notice variant as a (license_id, text) pair."""
    texts = [
        ("Apache-2.0", _APACHE_HEADER),
        ("Apache-2.0", _APACHE_HEADER + _APACHE_DISCLAIMER),
        ("MPL-2.0", _MOZILLA_HEADER),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        *FULL_TEXTS.items(),
    ]
    for license_id, names in LICENSE_NAMES.items():
        texts.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for title in (
            f"{article} {name}" for name in names for article in ("", "a", "the")
        ):
            texts += [
                (license_id, f"{prefix} {title}") for prefix in _DECLARATION_PREFIXES
            ]
            if license_id in FULL_TEXTS:
                texts.append((license_id, title + FULL_TEXTS[license_id]))
    return texts
