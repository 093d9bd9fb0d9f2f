"""Templates of common licenses: one-line notices, file headers and full texts.

Each is an SPDX name, a text, and the phrases that no similar license has.  A
license may have several.  The full texts in ``licenses/`` are verbatim.
"""

from __future__ import annotations

from importlib.resources import files

# Names as they stand in "licensed under ...".
NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License, Version 2"),
    ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
    ("MIT", "the MIT License"), ("MIT-0", "the MIT-0 License"), ("ISC", "the ISC License"), ("Zlib", "the zlib License"),
    ("LicenseRef-BSD", "the BSD License"),  # names no variant
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-2-Clause", "the 2-Clause BSD License"),
    ("BSD-2-Clause", "the Simplified BSD License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("BSD-3-Clause", "the New BSD License"), ("BSL-1.0", "the Boost Software License, Version 1.0"),
    *((f"MPL-{v}", f"the Mozilla Public License, {word}{v}") for v in ("1.1", "2.0") for word in ("Version ", "v. ", "")),
    *((f"EPL-{v}", f"the Eclipse Public License, {word}{v}") for v in ("1.0", "2.0") for word in ("Version ", "v ", "")),
    *((f"{short}-{v}", f"the {form}") for short, name, versions in (
        ("GPL", "GNU General Public License", ("2.0", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",)),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)))
      for v in versions for number in (v.removesuffix(".0"),)
      for form in (f"{name}, version {number}", f"{name} v{number}", f"{short} version {number}", f"{short}v{number}")),
    ("Unlicense", "the Unlicense"), ("CC0-1.0", "CC0 1.0"),
    *((f"CC-{short}-{v}", form) for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for v in ("2.0", "2.5", "3.0", "4.0") for form in (f"CC {short} {v}", f"a Creative Commons {name} {v}")),
)

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published
by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
GNU_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the {0} version {1} as
published by the Free Software Foundation."""
GNU_HEADERS = tuple(
    (spdx, text.format(name, number), *phrases)
    for spdx, name, number in (
        ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"))
    for text, phrases in ((GNU_HEADER, (name, f"version {number} of the License")), (GNU_ONLY, (f"{name} version {number}",))))

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. """
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
AS_IS = "THIS SOFTWARE IS PROVIDED"

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

SHORT_TEXTS = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
     "Apache License, Version 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""", "Mozilla Public License, v. 2.0"),
    ("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/""", "Mozilla Public License Version 1.1"),
    ("MIT", f"""{MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""),
    ("MIT-0", f"{MIT_GRANT}. THE SOFTWARE IS PROVIDED", "to do so. THE SOFTWARE IS PROVIDED"),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
     "permission notice appear in all copies"),
    ("0BSD", f"{ISC_GRANT}. THE SOFTWARE IS PROVIDED", "granted. THE SOFTWARE IS PROVIDED"),
    ("BSD-2-Clause", BSD_2 + AS_IS, f"distribution. {AS_IS}"),
    ("BSD-3-Clause", BSD_2 + BSD_NAMES + AS_IS, "endorse or promote products derived from this software"),
    ("BSD-4-Clause", BSD_2 + BSD_ADVERTISING + BSD_NAMES + AS_IS, "advertising materials mentioning features",
     "endorse or promote products derived from this software"),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original
software."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom
the Software is furnished to do so"""),
)

# The phrases of the full texts stand in their terms, which copies without the title still have.
FULL_TEXTS = (
    ("Apache-2.0",), ("CC0-1.0",), ("MPL-1.1",), ("MPL-2.0",), ("Unlicense",), ("GPL-2.0",), ("LGPL-3.0",),
    ("GPL-3.0", "Use with the GNU Affero General Public License"),
    ("LGPL-2.0", "new versions of the Library General Public License"),
    ("LGPL-2.1", "new versions of the Lesser General Public License"),
)
AGPL_NETWORK = """13. Remote Network Interaction; Use with the GNU General Public License.

  Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software.

  """


def full_text(name: str) -> str:
    return (files("lexiflow.llm") / "licenses" / f"{name}.txt").read_text(encoding="utf-8")


def agpl_text() -> str:
    """The terms of the AGPL: those of the GPL but for the name and section 13."""
    before, rest = full_text("GPL-3.0").split("13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("14. Revised Versions"):]
    rename = lambda text: text.replace("GNU General Public", "GNU Affero General Public")
    return rename(before) + AGPL_NETWORK + rename(after)


TEMPLATES = (
    *((spdx, f"Licensed under {name}", name.removeprefix("the ").removeprefix("a ")) for spdx, name in NAMES),
    *GNU_HEADERS, *SHORT_TEXTS,
    *((name, full_text(name), *phrases) for name, *phrases in FULL_TEXTS),
    ("AGPL-3.0", agpl_text(), "Remote Network Interaction"),
)
