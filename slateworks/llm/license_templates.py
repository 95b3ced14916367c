"""Templates for detecting common licenses: their standard notices and, where short, their grant text."""

from collections.abc import Iterator
from typing import NamedTuple

# Ascending precedence. "reserved" ranks lowest because "All rights reserved" often appears above an actual license.
CATEGORIES = (
    "reserved",
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "no-derivatives",
    "unknown",
)

# Map alternative spellings to the templates' terms, and split compounds that are also written as separate words.
SPELLING_ALIASES = {
    "noncommercial": "non commercial",
    "sharealike": "share alike",
    **dict.fromkeys(["noderivs", "noderivative", "noderivatives"], "no derivatives"),
    **dict.fromkeys(["derivs", "derivative"], "derivatives"),
    **dict.fromkeys(["v", "ver"], "version"),
}

_CC_TERMS = "nc nd sa commercial derivatives alike"
_GNU_VARIANTS = "lesser library affero"
_CC_EDITIONS = {
    "4.0": "International",
    "3.0": "Unported",
    "2.5": "Generic",
    "2.0": "Generic",
}


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``key_words`` identify it and must all align; put the rarest first.

    ``family_words`` distinguish related licenses. A match is rejected if it contains one that this template lacks.
    """

    license: str
    category: str
    key_words: str
    text: str
    family_words: str = ""


def _build_templates(
    license_id: str, category: str, key_words: str, *texts: str, family: str = ""
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(license_id, category, key_words, text, family) for text in texts
    ]


def _build_gnu_templates(
    short_name: str, variant: str, version: str
) -> list[LicenseTemplate]:
    name = f"GNU {variant} General Public License"
    license_id = f"{short_name}-{float(version)}"
    return [
        *_build_templates(
            license_id,
            "copyleft",
            f"gnu {variant} {version}",
            f"{name}, version {version}",
            f"This work is licensed under the {name}, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.",
            family=_GNU_VARIANTS,
        ),
        *_build_templates(
            license_id,
            "copyleft",
            f"{short_name} {version}",
            f"{short_name} version {version}",
            f"{short_name}-{version}",
        ),
    ]


def _build_cc_templates(
    terms: str, full_terms: str, category: str
) -> Iterator[LicenseTemplate]:
    for version, edition in _CC_EDITIONS.items():
        license_id = f"CC-{terms}-{version}"
        short_name = f"CC {terms} {version}"
        name = f"Creative Commons {full_terms} {version}"
        notice = f"This work is licensed under a {name} {edition} License."
        url = f"creativecommons.org/licenses/{terms.lower()}/{version}"
        yield from _build_templates(
            license_id,
            category,
            short_name,
            short_name,
            f"Licensed under {short_name}.",
            family=_CC_TERMS,
        )
        yield from _build_templates(
            license_id,
            category,
            f"commons {full_terms} {version}",
            name,
            notice,
            family=_CC_TERMS,
        )
        yield from _build_templates(license_id, category, url, url, family=_CC_TERMS)


_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

TEMPLATES = (
    *_build_templates(
        "MIT",
        "permissive",
        "license mit",
        "Released under the MIT License.",
        "MIT License",
        "License: MIT",
    ),
    *_build_templates(
        "MIT",
        "permissive",
        "sublicense furnished",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    *_build_templates(
        "Apache-2.0",
        "permissive",
        "apache license 2.0",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Apache License 2.0",
        "Apache 2.0 License",
        "License: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    *_build_templates(
        "BSD-2-Clause", "permissive", "retain reproduce", _BSD_TWO_CLAUSES
    ),
    *_build_templates(
        "BSD-3-Clause",
        "permissive",
        "endorse retain",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ),
    *_build_templates(
        "ISC",
        "permissive",
        "hereby fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *_build_templates(
        "MPL-2.0",
        "copyleft",
        "mozilla 2.0",
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_build_gnu_templates("GPL", "", "2"),
    *_build_gnu_templates("GPL", "", "3"),
    *_build_gnu_templates("LGPL", "Lesser", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser", "3"),
    *_build_gnu_templates("AGPL", "Affero", "3"),
    *_build_cc_templates("BY", "Attribution", "permissive"),
    *_build_cc_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_templates("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    *_build_cc_templates("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    *_build_cc_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"
    ),
    *_build_cc_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "no-derivatives"
    ),
    *_build_templates(
        "CC0-1.0",
        "public-domain",
        "cc0",
        "CC0 1.0",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    *_build_templates(
        "Unlicense",
        "public-domain",
        "unencumbered domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_templates(
        "All-Rights-Reserved", "reserved", "reserved rights", "All rights reserved."
    ),
)

# Category of each known SPDX identifier, including licenses that have no template and are detected only by tag.
SPDX_CATEGORIES = {
    **{template.license: template.category for template in TEMPLATES},
    **dict.fromkeys(["0BSD", "BSL-1.0", "Zlib"], "permissive"),
    **dict.fromkeys(
        ["EPL-1.0", "EPL-2.0", "EUPL-1.2", "GPL-1.0", "LGPL-2.0"], "copyleft"
    ),
}
