"""Templates for common license notices, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license identifier and one variant of its notice text."""

    license: str
    text: str


_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License"
)

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licenses as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

TEMPLATES = (
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(spdx_id, text.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for text in ("Licensed under the {name}, version {version}.", _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", text)
        for abbreviation, full_name in _CREATIVE_COMMONS
        for text in (
            f"Licensed under CC {abbreviation} 4.0.",
            f"Licensed under a Creative Commons {full_name} 4.0 International License.",
        )
    ),
)
TEMPLATES += tuple(
    LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in dict.fromkeys(template.license for template in TEMPLATES)
)

# Prefilter substrings. At least one appears in or near every notice.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
)

# Maps words that are interchangeable in a notice to their canonical form.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "v": "version",
}

# Words that negate a notice, and words that distinguish one license from another.
NEGATION_WORDS = frozenset({"not", "never", "longer"})
DISTINGUISHING_WORDS = NEGATION_WORDS | {
    *(
        "mit",
        "apache",
        "bsd",
        "isc",
        "mozilla",
        "gnu",
        "lesser",
        "affero",
        "gpl",
        "lgpl",
        "agpl",
    ),
    *(
        "cc",
        "nc",
        "sa",
        "nd",
        "attribution",
        "noncommercial",
        "sharealike",
        "noderivatives",
    ),
}
