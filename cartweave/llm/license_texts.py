"""Built-in license templates: standard public license texts, keyed by SPDX identifier."""

# Titles used to refer to each license in notices.
_LICENSE_TITLES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
    ],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Creative Commons license codes mapped to their titles.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version {} of
the License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""

# Standard grant text or file header for each license.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GPL.format(2),
    "GPL-3.0": _GPL.format(3),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.""",
    "LicenseRef-Proprietary": "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(license, text)`` templates for full texts, one-line notices and SPDX tags."""
    templates = list(_LICENSE_TEXTS.items())
    for spdx_id, titles in _LICENSE_TITLES.items():
        templates += [(spdx_id, f"under the {title}") for title in titles]
    for code, title in _CREATIVE_COMMONS_VARIANTS.items():
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{code}-{version}"
            templates.append((spdx_id, f"Creative Commons {title} {version}"))
            verbs = ("licensed", "released", "available")
            templates += [
                (spdx_id, f"{verb} under CC {code} {version}") for verb in verbs
            ]
    spdx_ids = dict(templates)
    return templates + [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
    ]
