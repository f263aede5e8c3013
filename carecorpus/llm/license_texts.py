"""The licences that are recognised by default, keyed by SPDX identifier.

These are the public texts of short licences, standard file headers and one-line notices. Long
licences are stored only as digests, in `license_digests`.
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

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD_CONDITIONS = """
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

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": f"{_ISC_GRANT},{_ISC_CONDITION}{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Each GNU licence's name and versions.
_GNU_LICENSES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The names used for each licence in notices and titles.
_LICENSE_TITLES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    **{
        f"{abbrev}-{float(version)}-only": (
            f"GNU {name}, version {version}",
            f"{abbrev}v{version}",
        )
        for abbrev, (name, versions) in _GNU_LICENSES.items()
        for version in versions
    },
    **{
        f"CC-{abbrev}-4.0": (f"Creative Commons {name} 4.0 International License",)
        for abbrev, name in _CREATIVE_COMMONS_LICENSES.items()
    },
}

_NOTICE_PREFIXES = tuple(
    f"{subject}{verb} under {article}"
    for subject in ("", "This work is ", "This project is ", "This software is ")
    for verb in ("licensed", "released", "distributed")
    for article in ("", "the ", "a ")
)


def get_builtin_license_texts() -> list[tuple[str, str]]:
    """Return (SPDX id, text) rows for every notice and every text, with and without a title."""
    rows = list(_LICENSE_TEXTS.items())
    for spdx_id, names in _LICENSE_TITLES.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        for name in (spdx_id, *names):
            rows += [(spdx_id, prefix + name) for prefix in _NOTICE_PREFIXES]
            if text := _LICENSE_TEXTS.get(spdx_id):
                rows += [
                    (spdx_id, f"{article}{name}\n{text}") for article in ("", "The ")
                ]
    return rows
