"""Licences and the notices that name them, as their publishers word them.

Phrases in braces tell a licence from its relatives and must be in a text word for word.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENSE_TEXTS: dict[str, str | list[str]] = {
    "mit-notice": "Released under the {MIT} License.",
    "apache-2.0-notice": "Licensed under the {Apache License, Version 2.0}.",
    "gpl-3.0-notice": "This work is licensed under the {GNU General Public License, version 3}.",
    "cc-by-nc-4.0-notice": "Licensed under {CC BY-NC 4.0}.",
    "mit": """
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
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "apache-2.0": """
Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "gpl-3.0": """
This program is free software: you can redistribute it and/or modify it under the terms of the {GNU
General Public License} as published by the Free Software Foundation, either {version 3 of the
License}, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.""",
    "gpl-2.0": """
This program is free software; you can redistribute it and/or modify it under the terms of the {GNU
General Public License} as published by the Free Software Foundation; either {version 2 of the
License}, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.""",
    "lgpl-2.1": """
This library is free software; you can redistribute it and/or modify it under the terms of the {GNU
Lesser General Public License} as published by the Free Software Foundation; either {version 2.1 of
the License}, or (at your option) any later version.

This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
Lesser General Public License for more details.""",
    "lgpl-3.0": """
This program is free software: you can redistribute it and/or modify it under the terms of the {GNU
Lesser General Public License} as published by the Free Software Foundation, either {version 3 of
the License}, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
Lesser General Public License for more details.""",
    "agpl-3.0": """
This program is free software: you can redistribute it and/or modify it under the terms of the {GNU
Affero General Public License} as published by the Free Software Foundation, either {version 3 of
the License}, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
Affero General Public License for more details.""",
    "mpl-2.0": """
This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "bsd-2-clause": _BSD.format(""),
    "bsd-3-clause": _BSD.format("""
3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote products derived from this software} without specific prior written permission.
"""),
    "unlicense": """
This is free and unencumbered software {released into the public domain}.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.""",
    "cc0-1.0": """
To the extent possible under law, the author has {waived all copyright and related or neighboring
rights} to this work.""",
}

#: Names under which notices refer to a licence.
_NAMES = {
    "mit": ["MIT License"],
    "isc": ["ISC License"],
    "apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, v2.0"],
    "bsd": ["BSD License"],
    "bsd-2-clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "bsd-3-clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "mpl-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
    "unlicense": ["Unlicense"],
    "cc0-1.0": ["CC0 1.0", "Creative Commons Zero"],
}
for _id, _name, _short, _versions in (
    ("gpl", "GNU General Public License", "GPL", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", "AGPL", ("3",)),
):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _NAMES[f"{_id}-{_full}"] = [f"{_name}, version {_v}", f"{_name} v{_v}", f"{_short} version {_v}", f"{_short} v{_v}", f"{_short}v{_v} license", f"{_short}-{_full}"]
for _short, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"cc-{_short.lower()}-{_v}"] = [f"CC {_short} {_v}", f"Creative Commons {_name} {_v}"]

for _id, _names in _NAMES.items():
    _key = f"{_id}-notice"
    _first = [LICENSE_TEXTS[_key]] if _key in LICENSE_TEXTS else []
    _more = [f"{_verb} under {_the}{{{_name}}}" for _name in _names for _verb, _the in (("Licensed", "the "), ("Released", "the "), ("Licensed", ""))]
    LICENSE_TEXTS[_key] = _first + _more
