"""Notice templates for detecting common licenses."""

from __future__ import annotations

# Full license names, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause Simplified License",
    "BSD-3-Clause": "BSD 3-Clause New or Revised License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    "EPL-2.0": "Eclipse Public License 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "Unlicense": "Unlicense",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation, either {} of the License, or (at your option) any "
    "later version."
)

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)

# Standard headers for long licenses and grant clauses for short ones.
_LICENSE_TEXTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License. See the License "
        "for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": (
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."
    ),
    "LicenseRef-Proprietary": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software, either in source code form or "
        "as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
}

# "All rights reserved" usually precedes a license grant, so it applies only if no other license matches.
FALLBACK_LICENSE = "LicenseRef-Proprietary"

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx_id, f"Licensed under the {name}")
        for spdx_id, name in _LICENSE_NAMES.items()
    ),
    *((spdx_id, f"Licensed under {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *(
        (spdx_id, _GNU_NOTICE.format(*name.split(", ")))
        for spdx_id, name in _LICENSE_NAMES.items()
        if "GPL" in spdx_id
    ),
    *_LICENSE_TEXTS.items(),
)
