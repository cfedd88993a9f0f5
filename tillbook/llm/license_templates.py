"""Standard notices, headers and texts of common licenses, by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. Words in braces distinguish it from similar licenses and are required for a match."""

    license: str
    form: str
    text: str


# Prefixes and license names used to build one-line notices.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU {Affero} General Public License, version {3}",
    "Apache-2.0": "the {Apache} License, Version {2}.0",
    "BSD-2-Clause": "the {BSD 2}-Clause License",
    "BSD-3-Clause": "the {BSD 3}-Clause License",
    "CC0-1.0": "{CC0} 1.0",
    "GPL-2.0": "the GNU {General Public} License, version {2}",
    "GPL-3.0": "the GNU {General Public} License, version {3}",
    "ISC": "the {ISC License}",
    "LGPL-2.1": "the GNU {Lesser} General Public License, version {2.1}",
    "LGPL-3.0": "the GNU {Lesser} General Public License, version {3}",
    "MIT": "the {MIT License}",
    "MPL-2.0": "the {Mozilla} Public License, version {2}.0",
}

# Creative Commons license conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_APACHE_HEADER = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{{{name}}} Public License as published by the Free Software Foundation, either version {{{version}}} of the License, or
(at your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse} or promote products derived from this software without specific prior written permission."""

_UNLICENSE_TEXT = """This is free and {unencumbered} software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

_ALL_LICENSE_NAMES = [*_LICENSE_NAMES.items()] + [
    (f"CC-{abbreviation}-4.0", name)
    for abbreviation, full_name in _CREATIVE_COMMONS_CONDITIONS.items()
    for name in (
        f"{{CC {abbreviation} 4}}.0",
        f"a Creative Commons {{{full_name} 4}}.0 International License",
    )
]

TEMPLATES = (
    *(
        Template(spdx, "notice", f"{prefix} {name}")
        for spdx, name in _ALL_LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        Template(spdx, "tag", f"{{SPDX}}-License-Identifier: {{{spdx}}}")
        for spdx in [*dict(_ALL_LICENSE_NAMES), "Unlicense"]
    ),
    Template("LicenseRef-All-Rights-Reserved", "notice", "{All rights reserved}"),
    Template(
        "AGPL-3.0", "header", _GNU_HEADER.format(name="Affero General", version="3")
    ),
    Template("Apache-2.0", "header", _APACHE_HEADER),
    Template("GPL-2.0", "header", _GNU_HEADER.format(name="General", version="2")),
    Template("GPL-3.0", "header", _GNU_HEADER.format(name="General", version="3")),
    Template(
        "LGPL-2.1", "header", _GNU_HEADER.format(name="Lesser General", version="2.1")
    ),
    Template(
        "LGPL-3.0", "header", _GNU_HEADER.format(name="Lesser General", version="3")
    ),
    Template("MPL-2.0", "header", _MOZILLA_HEADER),
    Template("BSD-2-Clause", "text", _BSD_TEXT),
    Template("BSD-3-Clause", "text", f"{_BSD_TEXT}\n{_BSD_THIRD_CLAUSE}"),
    Template("ISC", "text", _ISC_TEXT),
    Template("MIT", "text", _MIT_TEXT),
    Template("Unlicense", "text", _UNLICENSE_TEXT),
)
