"""Licence notices by SPDX identifier: short statements, and the standard texts that stand in source files."""

from __future__ import annotations

_GNU = "under the terms of the GNU {name} as published by the Free Software Foundation"
_LATER = "This {what} is free software: you can redistribute it and/or modify it " + _GNU + ", either version {version} of the License, or (at your option) any later version."
_ONLY = "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation"
_ONLY_OF = "This {what} is free software; you can redistribute it and/or modify it " + _GNU + "; version {version} of the License."

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_2 = _BSD + (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_ADVERTISING = " All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
_ENDORSE = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_MIT_0 = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction,"
    " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")

#: Standard texts.
_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", _MIT_0 + ", subject to the following conditions:"),
    ("MIT-0", _MIT_0 + "."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_2 + _ENDORSE),
    ("BSD-3-Clause", _BSD_2 + " The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", _BSD_2 + _ADVERTISING + _ENDORSE),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
]

#: Names in short statements.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
}

#: Identifier, name and short name of the GNU licences with their versions.
_GNU_LICENSES = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "Affero General Public License", ["3"]),
]

#: Creative Commons licences: the words of their full names, as older and newer versions spell them.
_CC = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}


def _templates() -> list[tuple[str, str]]:
    out, names = list(_TEXTS), [(k, n) for k, own in _NAMES.items() for n in own]
    for short, name, versions in _GNU_LICENSES:
        for version in versions:
            key = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            for what in ("program", "library"):
                out += [(key, text.format(what=what, name=name, version=version)) for text in (_LATER, _ONLY, _ONLY_OF)]
            names += [(key, f"GNU {name}{by}{version}") for by in (", version ", " v", " ")]
            names += [(key, f"{gnu}{short}{by}{version}") for gnu in ("", "GNU ") for by in ("v", " v", "-", " version ")]
            out.append((key, f"This work is licensed under the GNU {name}, version {version}."))
    out += [(key, f"{verb} under the {name}.") for key, name in names for verb in ("Licensed", "Released", "Distributed")]
    for short, full in _CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            key = f"CC-{short}-{version}"
            out.append((key, f"Licensed under CC {short} {version}."))
            out += [(key, f"Licensed under a Creative Commons {name} {version}{region} License.") for name in full for region in ("", " International" if version == "4.0" else " Unported")]
    out += [("CC0-1.0", "Licensed under CC0 1.0."), ("CC0-1.0", "Licensed under the Creative Commons CC0 1.0 Universal")]
    out += [(key, f"SPDX-License-Identifier: {key}") for key in sorted({k for k, _ in out})]
    return list(dict.fromkeys(out))


TEMPLATES = _templates()

#: What names say that may also be holders or short forms: they only count against a notice that names its licence so.
NAMES = frozenset("apache mozilla eclipse boost mit isc bsd zlib gpl lgpl agpl".split())

#: Words that tell a licence from its relatives, by what they say. A notice has those of its template and no others.
TELLING = {
    "apache": "apache", "mozilla": "mozilla", "mpl": "mozilla", "eclipse": "eclipse", "epl": "eclipse", "boost": "boost", "mit": "mit", "isc": "isc", "bsd": "bsd", "zlib": "zlib",
    "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "lesser": "lesser", "affero": "affero", "library general": "library", "subject to": "subject",
    "advertising materials": "advertising", "neither the": "endorse", "nc": "nc", "noncommercial": "nc", "non commercial": "nc",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "no derivatives": "nd", "no derivs": "nd", "no derivative": "nd",
    "sa": "sa", "sharealike": "sa", "share alike": "sa",
}
