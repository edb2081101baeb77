"""Default catalogue of licence texts and notices, used when a scan is not given a custom one."""

import json
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

# Licence families, ordered from least to most restrictive.
FAMILIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Maps each SPDX identifier to its family, followed by the aliases used in notices.
LICENCES = {
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "Zlib": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "MPL-2.0": ("weak-copyleft", "Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("weak-copyleft", "Eclipse Public License, Version 2.0"),
    "LGPL-2.1": (
        "weak-copyleft",
        "GNU LGPL 2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": (
        "weak-copyleft",
        "GNU LGPL 3",
        "GNU Lesser General Public License, version 3",
    ),
    "GPL-2.0": ("copyleft", "GNU GPL 2", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GNU GPL 3", "GNU General Public License, version 3"),
    "AGPL-3.0": (
        "copyleft",
        "GNU AGPL 3",
        "GNU Affero General Public License, version 3",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "no-derivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
}

# The parts of a one-line notice: "<subject> <verb> under <name> <suffix>".
_SUBJECTS = (
    "",
    *(
        f"This {noun} is"
        for noun in ("work", "file", "code", "software", "project", "document")
    ),
)
_VERBS = ("licensed", "released", "distributed", "published", "available")
_SUFFIXES = ("", "license")

_ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "proprietary",
    "All rights reserved.",
)

# Full texts of the short licences, and standard headers of the long ones.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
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
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.""",
    "BSD-2-Clause": _BSD.format("").replace("\n\n", "\n"),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format("program", "General", "2"),
    "GPL-3.0": _GNU_HEADER.format("program", "General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("program", "Affero General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("library", "Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("library", "Lesser General", "3"),
}


def known_licences(spark: SparkSession) -> DataFrame:
    """Build the default catalogue with columns `licence`, `family` and `text`.

    Includes each licence text with and without a title, its opening paragraph (which identifies it
    inside a longer document), and common one-line notices.
    """
    entries = [_ALL_RIGHTS_RESERVED]
    for licence, (family, *names) in LICENCES.items():
        names = [licence, *names]
        texts = [
            "{} {} under {} {}".format(*parts)
            for parts in product(_SUBJECTS, _VERBS, names, _SUFFIXES)
        ]
        texts += [
            f"SPDX-License-Identifier: {licence}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        if licence_text := LICENCE_TEXTS.get(licence):
            titles = [
                "",
                *(f"{name} License {tag}" for name in names for tag in ("", licence)),
            ]
            texts += [f"{title}\n{licence_text}" for title in titles] + [
                licence_text.partition("\n\n")[0]
            ]
        entries += [(licence, family, text) for text in texts]
    # Embed the catalogue as a literal so that it needs no Python workers on the executors.
    literal = from_json(lit(json.dumps(entries)), "array<array<string>>")
    df = spark.range(1, numPartitions=1).select(explode(literal))
    return df.select(
        *[
            col("col")[i].alias(name)
            for i, name in enumerate(["licence", "family", "text"])
        ]
    )
