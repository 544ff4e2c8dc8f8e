"""Names and standard notices of common public licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Licence text to match, with at least one required key phrase marked in [brackets]."""

    name: str
    label: str
    text: str


# Unversioned names of four licence families.
FAMILY_NAMES = [
    LicenseTemplate("gpl name", "gpl", "[GNU General Public License]"),
    LicenseTemplate("apache name", "apache", "[Apache License]"),
    LicenseTemplate("cc-by name", "cc-by", "[CC BY]"),
    LicenseTemplate("mit name", "mit", "[MIT License]"),
]

# Short references to each licence. Every word of a reference must match.
_REFERENCES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": ["SPDX-License-Identifier: BSD"],
    "cc-by": ["Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl-2.0": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3.0": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl-2.0": ["SPDX-License-Identifier: MPL-2.0"],
}

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the [GNU General Public License] as published by the Free Software Foundation, either
    [version {}] of the License, or (at your option) any later version."""

# Opening text of the standard file header published by each licence's steward.
_NOTICES = {
    "apache-2.0": """Licensed under the [Apache License], [Version 2.0] (the "License"); you may not
        use this file except in compliance with the License.""",
    "bsd": """[Redistribution and use] in [source and binary forms], with or without modification,
        [are permitted] provided that the following conditions are met""",
    "gpl-2.0": _GPL_NOTICE.format(2),
    "gpl-3.0": _GPL_NOTICE.format(3),
    "isc": """[Permission to use], copy, modify, and/or distribute this software for any purpose
        [with or without fee] is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """[Permission is hereby granted], [free of charge], to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software
        [without restriction]""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License], v.
        [2.0]. If a copy of the MPL was not distributed with this file, You can obtain one""",
    "unlicense": """This is [free and unencumbered] software released into the [public domain].""",
}

TEMPLATES = [
    *FAMILY_NAMES,
    *(
        LicenseTemplate(text, label, f"[{text}]")
        for label, texts in _REFERENCES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(f"{label} notice", label, text)
        for label, text in _NOTICES.items()
    ),
]
