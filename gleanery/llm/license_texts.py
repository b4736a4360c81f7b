"""Templates for licence detection: the published notices and short texts of common licences.

Keys are SPDX identifiers. A licence may have several templates, such as a one-line statement and a
standard header. Long licences are matched by their title and their notice.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_APACHE_FOUNDATION_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements. See the NOTICE file distributed with this work for additional
information regarding copyright ownership. The ASF licenses this file to You under the Apache
License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""


def _gnu_templates(name: str, version: str, date: str) -> tuple[str, ...]:
    grant = f"""This program is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
    warranty = f"""This program is distributed in the hope that it will be useful, but without any
    warranty; without even the implied warranty of merchantability or fitness for a particular
    purpose. See the {name} for more details. You should have received a copy of the {name} along
    with this program."""
    statement = f"This work is licensed under the {name}, version {version}."
    return (
        *_title_templates(name, version, date),
        statement,
        grant,
        f"{grant} {warranty}",
    )


def _title_templates(name: str, version: str, date: str) -> tuple[str, ...]:
    return f"{name} Version {version}", f"{name} Version {version}, {date}"


def _creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


def _statement_templates(name: str) -> tuple[str, ...]:
    return name, f"Released under the {name}.", f"Licensed under the {name}."


_OPEN_LICENSE_TEMPLATES = {
    "AGPL-3.0": _gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        *_statement_templates("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004",
        APACHE_HEADER,
        APACHE_HEADER.partition("http")[0],
        _APACHE_FOUNDATION_HEADER,
    ),
    "Artistic-1.0": ("The Artistic License Preamble",),
    "Artistic-2.0": _statement_templates("Artistic License 2.0"),
    "BSD-2-Clause": (
        *_statement_templates("BSD 2-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        *_statement_templates("BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "CC0 1.0 Universal Public Domain Dedication",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "GFDL-1.2": _title_templates(
        "GNU Free Documentation License", "1.2", "November 2002"
    ),
    "GFDL-1.3": _title_templates(
        "GNU Free Documentation License", "1.3", "3 November 2008"
    ),
    "GPL-1.0": _gnu_templates("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "ISC": (*_statement_templates("ISC License"), _ISC_GRANT),
    "LGPL-2.0": _gnu_templates("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "MIT": (*_statement_templates("MIT License"), MIT_TEXT),
    "MPL-1.1": _statement_templates("Mozilla Public License Version 1.1"),
    "MPL-2.0": (
        *_statement_templates("Mozilla Public License Version 2.0"),
        _MOZILLA_HEADER,
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = {
    **{
        name: (*texts, f"SPDX-License-Identifier: {name}")
        for name, texts in _OPEN_LICENSE_TEMPLATES.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved.", "Copyright. All rights reserved."),
}
