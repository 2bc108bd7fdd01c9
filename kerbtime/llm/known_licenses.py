"""Default catalogue for license scanning: full license texts and common notices."""

from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from kerbtime.session import create_literal_df

# Maps license kind -> SPDX id -> common names.
# Kinds are ordered from least to most restrictive.
LICENSE_NAMES = {
    "public-domain": {
        "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
        "Unlicense": ["Unlicense"],
    },
    "permissive": {
        "MIT": ["MIT"],
        "ISC": ["ISC"],
        "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
        "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
        "Apache-2.0": [
            "Apache 2.0",
            "Apache License 2.0",
            "Apache License, Version 2.0",
            "Apache Software License 2.0",
        ],
        "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    },
    "copyleft": {
        "MPL-2.0": [
            "MPL 2.0",
            "Mozilla Public License 2.0",
            "Mozilla Public License, v. 2.0",
        ],
        "LGPL-3.0-only": [
            "LGPLv3",
            "LGPL 3.0",
            "GNU Lesser General Public License, version 3",
        ],
        "GPL-2.0-only": ["GPLv2", "GPL 2.0", "GNU General Public License, version 2"],
        "GPL-3.0-only": ["GPLv3", "GPL 3.0", "GNU General Public License, version 3"],
        "GPL-3.0-or-later": ["GPLv3 or later", "GPL 3.0 or later"],
        "AGPL-3.0-only": [
            "AGPLv3",
            "AGPL 3.0",
            "GNU Affero General Public License, version 3",
        ],
        "CC-BY-SA-4.0": [
            "CC BY-SA 4.0",
            "Creative Commons Attribution-ShareAlike 4.0 International",
        ],
    },
    "restricted": {
        "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
        "CC-BY-NC-4.0": [
            "CC BY-NC 4.0",
            "Creative Commons Attribution-NonCommercial 4.0 International",
        ],
        "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
        "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    },
    "proprietary": {"LicenseRef-Reserved": []},
}
LICENSE_KINDS = list(LICENSE_NAMES)

# One-line notices are the Cartesian product of these lists; ``{}`` is the license name.
NOTICE_PARTS = [
    ["", "This work is", "This project is", "This software is", "This file is"],
    ["licensed under", "released under", "distributed under", "available under"],
    ["{}", "the {}", "the {} License", "a {} License", "the terms of the {} License"],
]

# Titles that may precede a license text.
TITLE_TEMPLATES = [
    "{name}",
    "{name} License",
    "{name} License ({id})",
    "The {name} License",
    "The {name} License ({id})",
]

# Published texts of short licenses and standard notices of long ones, without copyright lines.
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
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CONDITION = """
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
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GPL_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.
"""
LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_NOTICE,
    "MPL-2.0": _MPL_NOTICE,
    "GPL-3.0-or-later": _GPL_NOTICE,
    "LicenseRef-Reserved": "All rights reserved.",
}
# The text after this marker is an appendix on how to apply the license, which copies often omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``kind`` and ``text``, with one row per known text variant."""
    rows = [
        (license_id, kind, text)
        for kind, licenses in LICENSE_NAMES.items()
        for license_id, names in licenses.items()
        for text in _build_text_variants(license_id, names)
        + _load_full_texts(license_id)
    ]
    return create_literal_df(spark, rows, "license string, kind string, text string")


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Return the default catalogue extended with the full license texts in ``directory``.

    Use this to add custom licenses. Each file must be named ``<id>.txt`` or ``<id>``. Licenses
    missing from ``LICENSE_NAMES`` get a null ``kind``.
    """
    known_df = known_licenses(spark)
    custom_df = spark.read.text(directory, wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        col("value").alias("text"),
    )
    kinds_df = known_df.select("license", "kind").distinct()
    return known_df.unionByName(custom_df.join(kinds_df, "license", "left"))


def _build_text_variants(license_id: str, names: list[str]) -> list[str]:
    variants = [
        " ".join(parts).format(name) for name, *parts in product(names, *NOTICE_PARTS)
    ]
    variants.append(f"SPDX-License-Identifier: {license_id}")
    if text := LICENSE_TEXTS.get(license_id):
        titles = (
            title.format(name=name, id=license_id)
            for name, title in product(names, TITLE_TEMPLATES)
        )
        variants += [text, *(f"{title}\n{text}" for title in titles)]
    return variants


def _load_full_texts(license_id: str) -> list[str]:
    """Load the published text from ``license_texts``, if present, with and without its appendix."""
    file = resources.files(__package__) / "license_texts" / f"{license_id}.txt"
    if not file.is_file():
        return []
    text = file.read_text(encoding="utf-8")
    terms, end_marker, _ = text.partition(_END_OF_TERMS)
    return [text, terms + end_marker, terms] if end_marker else [text]
