"""Templates for the standard text of common licenses and notices, in ``token_automata`` syntax."""

from __future__ import annotations

# Maps each license family's label to its common name.
LICENSE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

_LICENSED_UNDER = "(licensed|licenced|released|distributed|available|published) under [the terms of] [the|a]"
_COPYRIGHT = "[Copyright {holder:16}] [All rights reserved.]"
_SPDX = "SPDX-License-Identifier:"

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of {work:12} to
    deal in the (Software|Materials) without restriction, including without limitation the rights to
    use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    (Software|Materials), and to permit persons to whom the (Software is|Materials are) furnished to
    do so, subject to the following conditions: The above copyright notice and this permission
    notice [including the next paragraph] shall be included in all copies or substantial portions of
    the (Software|Materials).
    [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL {holder:10} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.]
"""
_ISC = """
    Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {bullet:1} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {bullet:1} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    {bullet:1} Neither the name of {holder:12} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY {holder:12} "AS IS"'
_APACHE_HEADER = """
    [the "License"; you may not use this file except in compliance with the License.
    [You may obtain a copy of the License at]]
"""
_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU
"""
_GNU_PUBLISHER = (
    "General Public License as published by the Free Software Foundation, [either]"
)
_MPL = """
    This Source Code Form is subject to the terms of the Mozilla Public License, (v|version) 2.0.
"""
_ZLIB = """
    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# GNU license variants: (label, qualifier before "General Public License", version).
_GNU_VARIANTS = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)

# Creative Commons licenses: maps the abbreviation after "CC" to the full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution (ShareAlike|Share Alike)",
    "by-nd": "Attribution (NoDerivatives|NoDerivs)",
    "by-nc": "Attribution (NonCommercial|Non Commercial)",
    "by-nc-sa": "Attribution (NonCommercial|Non Commercial) (ShareAlike|Share Alike)",
    "by-nc-nd": "Attribution (NonCommercial|Non Commercial) (NoDerivatives|NoDerivs)",
}

# (label, template) pairs. A label may have multiple templates.
TEMPLATES = (
    ("mit", f"{_COPYRIGHT} {_MIT}"),
    ("mit", f"{_LICENSED_UNDER} MIT (License|Licence)"),
    ("mit", f"{_SPDX} MIT"),
    ("isc", f"{_COPYRIGHT} {_ISC}"),
    ("bsd-2-clause", f"{_COPYRIGHT} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-2-clause", f"({_LICENSED_UNDER}|{_SPDX}) BSD 2-Clause [License]"),
    (
        "bsd-3-clause",
        f"{_COPYRIGHT} {_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    ("bsd-3-clause", f"({_LICENSED_UNDER}|{_SPDX}) BSD 3-Clause [License]"),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache [Software] [License] [Version|v] 2.0 {_APACHE_HEADER}",
    ),
    ("apache-2.0", f"{_SPDX} Apache-2.0"),
    *[
        (label, template)
        for label, qualifier, version in _GNU_VARIANTS
        for template in (
            f"{_GNU_GRANT} {qualifier} {_GNU_PUBLISHER} version {version} [of the License]",
            f"{_LICENSED_UNDER} GNU {qualifier} General Public License [version|v] {version}",
            f"{_SPDX} {label}",
        )
    ],
    ("mpl-2.0", _MPL),
    ("zlib", _ZLIB),
    ("unlicense", _UNLICENSE),
    ("cc0-1.0", f"({_LICENSED_UNDER}|{_SPDX}) [Creative Commons] CC0 [1.0]"),
    *[
        (f"cc-{abbreviation}", template)
        for abbreviation, name in _CREATIVE_COMMONS.items()
        for template in (
            f"[{_LICENSED_UNDER}] CC {abbreviation} (1.0|2.0|2.5|3.0|4.0)",
            f"[{_LICENSED_UNDER}] Creative Commons {name} (1.0|2.0|2.5|3.0|4.0|License|Licence)",
        )
    ],
    ("all-rights-reserved", "[Copyright {holder:16}] All rights reserved."),
)
