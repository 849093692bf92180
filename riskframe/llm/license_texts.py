"""Texts by which licences are known, under their SPDX identifiers.

Licences of many pages are kept as files in ``license_files``.
"""

import re
from importlib.resources import files

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_SOURCE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

WHOLE = {
    "MIT": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{WARRANTY}""",
    "ISC": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

{ISC_WARRANTY}""",
    "0BSD": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted.

{ISC_WARRANTY}""",
    "BSD-2-Clause": f"{BSD_SOURCE}\n\n{BSD_WARRANTY}",
    "BSD-3-Clause": f"{BSD_SOURCE}\n\n{BSD_NAMES}\n\n{BSD_WARRANTY}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
}

# Titles that stand above some of the texts.
TITLES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "0BSD": "BSD Zero Clause License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
}

# A notice is an opening and a name: "Released under the MIT License."
OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Published under",
    "Available under",
    "This work is licensed under",
    "This text is licensed under",
    "This software is licensed under",
    "This project is licensed under",
    "SPDX-License-Identifier:",
)
NAMES = {
    "MIT": ("MIT", "MIT License"),
    "ISC": ("ISC", "ISC License"),
    "0BSD": ("0BSD",),
    "BSD-2-Clause": ("BSD-2-Clause", "BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD-3-Clause", "BSD 3-Clause License"),
    "Apache-2.0": ("Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0"),
    "MPL-2.0": ("MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "GPL-2.0-only": ("GPL-2.0", "GPL v2", "GPL-2.0-only", "GNU General Public License, version 2"),
    "GPL-3.0-only": ("GPL-3.0", "GPL v3", "GPL-3.0-only", "GNU General Public License, version 3"),
    "LGPL-3.0-only": ("LGPL-3.0", "LGPL v3", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0-only": ("AGPL-3.0", "AGPL v3", "GNU Affero General Public License, version 3"),
    "CC0-1.0": ("CC0-1.0", "CC0 1.0", "Creative Commons Zero 1.0"),
    "CC-BY-4.0": ("CC-BY-4.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC-BY-NC-4.0", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-ND-4.0": ("CC-BY-ND-4.0", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
}


def full_texts() -> list[tuple[str, str]]:
    """The licences in ``license_files``: as they are, without the appendix on how to use
    them, and without the title and address above the terms."""
    out = []
    for file in sorted(files("riskframe.llm").joinpath("license_files").iterdir(), key=lambda f: f.name):
        full = file.read_text(encoding="utf-8")
        terms = re.split("(?<=END OF TERMS AND CONDITIONS)", full)[0]
        body = terms[max(0, terms.find("Everyone is permitted to copy")) :]
        out += [(file.name.removesuffix(".txt"), text) for text in dict.fromkeys((full, terms, body))]
    return out
