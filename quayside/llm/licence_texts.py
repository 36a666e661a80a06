"""Licence notices as their publishers word them, by licence identifier.

A licence may have several notices: the line that names it and the longer
statement that its authors ask to put in front of a work.  Words in square
brackets tell a licence from its relatives: a text has to hold them exactly,
with no other word between them.  ``BSD`` stands for a notice that doesn't
say which of the BSD licences it means.
"""

from itertools import product

_LINES = ("Licensed under the", "Released under the")

#: Names that a line continues with "License".
_NAMES = [
    ("MIT", "MIT"), ("MIT-0", "MIT-0"), ("MIT-0", "MIT No Attribution"), ("ISC", "ISC"), ("BSD", "BSD"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-2-Clause", "2-Clause BSD"), ("BSD-2-Clause", "Simplified BSD"),
    ("BSD-3-Clause", "BSD 3-Clause"), ("BSD-3-Clause", "3-Clause BSD"), ("BSD-3-Clause", "New BSD"), ("BSD-3-Clause", "Modified BSD"),
    ("BSD-4-Clause", "BSD 4-Clause"), ("BSD-4-Clause", "4-Clause BSD"), ("BSD-4-Clause", "Original BSD"), ("Apache-2.0", "Apache 2.0"),
]

#: Names that end a line.
_FULL_NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "MPL 2.0"), ("MPL-1.1", "Mozilla Public License, version 1.1"), ("MPL-1.1", "Mozilla Public License 1.1"), ("MPL-1.1", "MPL 1.1"),
]

_GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"),
        ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
_LATER = ("or later", "or any later version", "or (at your option) any later version")

_REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                   "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
                   "of conditions and the following disclaimer.")
_BINARY_FORM = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                "disclaimer in the documentation and/or other materials provided")
_NO_ENDORSEMENT = ("[Neither the name of] the copyright holder nor the names of its contributors may be used to endorse or promote products "
                   "derived from this software without specific prior written permission.")

_TERMS = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs", "No Derivatives")}


def _gnu_notices() -> list[tuple[str, str]]:
    notices = []
    for short, kind, version in _GNU:
        licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        names = [f"GNU {kind} Public License, version {version}", f"GNU {kind} Public License v{version}", f"GNU {kind} Public License {version}",
                 f"{short} version {version}", f"{short}v{version}", f"{short} v{version}", f"{short} {version}"]
        for line, name in product((*_LINES, "This work is licensed under the"), names):
            notices.append((licence, f"{line} [{name}]."))
            notices += [(f"{licence}-or-later", f"{line} [{name} {later}].") for later in _LATER]
        terms = (f"free software; you can redistribute it and/or modify it under the terms of the [GNU {kind} Public License] "
                 "as published by the Free Software")
        for work in ("program", "library"):
            notices += [(licence, f"This {work} is {terms} [Foundation, version {version}]."),
                        (licence, f"This {work} is {terms} [Foundation; version {version} of the License]."),
                        (f"{licence}-or-later", f"This {work} is {terms} Foundation; either [version {version} of the License], or (at your "
                                                "option) [any later version].")]
    return notices


def _creative_commons_notices() -> list[tuple[str, str]]:
    notices = []
    for parts, version in product(((), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")), ("4.0", "3.0", "2.5", "2.0", "1.0")):
        short = "-".join(("BY", *parts))
        licence = f"CC-{short}-{version}"
        notices.append((licence, f"Licensed under [CC {short} {version}]."))
        for terms in product(*(_TERMS[p] for p in parts)):
            name = "-".join(("Attribution", *terms))
            end = {"4.0": " International", "3.0": " Unported"}.get(version, "")
            notices.append((licence, f"This work is licensed under a [Creative Commons {name} {version}]{end} License."))
            notices.append((licence, f"[{name} {version}]{end} (CC {short} {version})"))
    return notices


NOTICES = [
    *((licence, f"{line} [{name}] License.") for line, (licence, name) in product(_LINES, _NAMES)),
    *((licence, f"{line} [{name}].") for line, (licence, name) in product(_LINES, _FULL_NAMES)),
    *_gnu_notices(),
    *_creative_commons_notices(),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, [subject to the following conditions]: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "[provided that the above copyright notice and this permission notice appear in all copies]."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is [hereby granted. "
             "THE SOFTWARE IS PROVIDED] \"AS IS\""),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                   "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
                   "for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD", _REDISTRIBUTION),
    ("BSD-2-Clause", f"{_REDISTRIBUTION} {_BINARY_FORM} [with the distribution. THIS SOFTWARE IS PROVIDED BY] THE COPYRIGHT HOLDERS AND "
                     "CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", f"{_REDISTRIBUTION} {_BINARY_FORM} with the distribution. {_NO_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{_REDISTRIBUTION} {_BINARY_FORM} with the distribution. [All advertising materials] mentioning features or use of this "
                     "software must display the following acknowledgement: This product includes software developed by the organization. "
                     f"{_NO_ENDORSEMENT}"),
]
