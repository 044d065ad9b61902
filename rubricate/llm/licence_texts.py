"""Licence notice texts used to train the classifier and verify its predictions."""

PROPRIETARY = "Proprietary"

# Sentence templates with a placeholder for the licence name.
FRAMES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "The text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]


def _creative_commons(code: str, conditions: str) -> list[str]:
    versions = ["4.0 International License", "3.0 Unported License", "License"]
    full_names = [
        f"Creative Commons Attribution{conditions} {version}" for version in versions
    ]
    return [*full_names, f"CC BY{code} 4.0", f"CC BY{code} 3.0"]


# Full names, common abbreviations and SPDX identifiers for each licence family.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"],
    "CC-BY": _creative_commons("", ""),
    "CC-BY-NC": _creative_commons("-NC", "-NonCommercial"),
    "CC-BY-NC-ND": _creative_commons("-NC-ND", "-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA": _creative_commons("-NC-SA", "-NonCommercial-ShareAlike"),
    "CC-BY-ND": _creative_commons("-ND", "-NoDerivatives"),
    "CC-BY-SA": _creative_commons("-SA", "-ShareAlike"),
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "Public-Domain": ["CC0 1.0 Universal", "CC0", "Unlicense"],
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation"
)

# Opening text of each family's standard notice.
NOTICES = {
    "AGPL": [_GNU_NOTICE.format("GNU Affero General Public License")],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "GPL": [_GNU_NOTICE.format("GNU General Public License")],
    "LGPL": [_GNU_NOTICE.format("GNU Lesser General Public License")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "Public-Domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Names and opening grant text of licences outside the supported families.
OTHER_NAMES = [
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "BUSL-1.1",
    "CDDL-1.0",
    "Eclipse Public License",
    "EUPL-1.2",
    "ISC",
    "ISC License",
    "Open Database License",
    "Server Side Public License",
    "SIL Open Font License, Version 1.1",
    "Zlib",
]
OTHER_NOTICES = [
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted",
    "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely",
]

# Negated templates, which state that a licence does not apply.
DENIALS = [
    "Not licensed under the {}.",
    "This work is not released under {}.",
    "This software is no longer available under the terms of the {}.",
]

# Normalization rules mapping lowercase spelling variants to the classifier's canonical tokens.
SPELLINGS = {
    "licence": "license",
    r"non[- ]?commercial": "noncommercial",
    r"no[- ]?deriv(?:s|atives?(?: works)?)": "noderivatives",
    r"share[- ]?alike": "sharealike",
    r"n(ot|ever|o longer|['’]t)(?=(\s+\w+){0,2}\s+(under|governed by|dedicated)\b)": " denied",
}

# Terms that restrict a grant. A family is ruled out by any such term missing from its templates.
RESTRICTIONS = frozenset(
    [
        "affero",
        "agpl",
        "agplv3",
        "denied",
        "gpl",
        "gplv2",
        "gplv3",
        "lesser",
        "lgpl",
        "lgplv3",
    ]
    + ["noderivatives", "noncommercial", "sharealike"]
    + [("by", "nc"), ("by", "nd"), ("by", "sa"), ("nc", "nd"), ("nc", "sa")]
)

# Stop words in licence names, which do not distinguish between families.
GENERIC_WORDS = frozenset(
    "gnu international license style universal unported v version".split()
)

# Families that grant rights, ordered from most restrictive to most permissive.
STRICTEST_FIRST = [
    "CC-BY-NC-ND",
    "CC-BY-NC-SA",
    "CC-BY-NC",
    "CC-BY-ND",
    "AGPL",
    "GPL",
    "CC-BY-SA",
    "LGPL",
    "MPL",
    "CC-BY",
    "Apache",
    "BSD",
    "MIT",
    "Public-Domain",
]

# Hard negatives: synthetic sentences that use licence vocabulary but are not notices.
LOOKALIKES = [
    "She renewed her driving license before the trip.",
    "The restaurant is licensed to sell wine.",
    "He studied at MIT and later worked on the Apache web server.",
    "The prisoner was released under supervision.",
    "The general public may use this library free of charge.",
    "All seats are reserved, and all visitors have the same rights.",
    "Version 2.0 of the software is available now.",
    "This work is distributed over 3 or 4 teams.",
    "GNU, BSD and Mozilla are well known for their source code.",
    "Wir fahren mit dem Zug.",
]


def templates() -> dict[str, list[str]]:
    """Return all known notice texts, keyed by licence family."""
    return {
        family: [
            template.format(name)
            for name in NAMES.get(family, [])
            for template in FRAMES
        ]
        + NOTICES.get(family, [])
        for family in sorted({*NAMES, *NOTICES})
    }
