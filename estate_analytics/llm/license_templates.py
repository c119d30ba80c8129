"""Text templates for detecting common licenses.

Phrases in square brackets distinguish a license from closely related ones. They must match exactly,
regardless of how well the rest of the template matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import product

# Distinctive sentences from each license's standard text or header, keyed by SPDX identifier where
# one exists.
NOTICES = {
    "0BSD": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is [hereby granted. THE SOFTWARE] IS PROVIDED "AS IS" """,
    ),
    "All-Rights-Reserved": ("All rights reserved",),
    "Apache-2.0": (
        "[Apache License, Version 2.0, January 2004]",
        "[apache.org/licenses/LICENSE-2.0]",
        """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "Artistic-1.0": (
        """The intent of this document is to state the conditions under which a Package may be
        copied, such that the Copyright Holder maintains some semblance of artistic control""",
    ),
    "BSL-1.0": ("[Boost Software License - Version 1.0 - August 17th, 2003]",),
    "CC0-1.0": ("[CC0 1.0 Universal]", "[creativecommons.org/publicdomain/zero/1.0]"),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is [hereby granted, provided that] the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    "MIT": (
        "[opensource.org/licenses/MIT]",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the [Mozilla Public License Version 1.1]",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Zlib": (
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions""",
    ),
}

# A license name alone is only a mention. It counts as a grant when it follows one of these phrases.
GRANT_PHRASES = (
    "under",
    "under the",
    "under a",
    "terms of the",
    "license or the",
    "License:",
)
LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License v. 2.0", "Eclipse Public License 2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT Licence"),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ),
}

# BSD license clauses. The variants differ only in which clauses they include.
_BSD_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice"""
_BSD_DOCUMENTATION = """, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """ [All advertising materials] mentioning features or use of this software must
    display the following acknowledgement: This product includes software developed by"""
_BSD_ENDORSEMENT = """ Neither the name of the copyright holder nor the names of its contributors
    may be used [to endorse or promote] products derived from this software without specific prior
    written permission."""

# The full name of each GNU license and the release date in the title of each version.
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", {"3": "19 November 2007"}),
    "GFDL": (
        "GNU Free Documentation License",
        {"1.2": "November 2002", "1.3": "3 November 2008"},
    ),
    "GPL": (
        "GNU General Public License",
        {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"},
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        {"2": "June 1991", "2.1": "February 1999", "3": "29 June 2007"},
    ),
}
_GNU_VERSION_PHRASES = (
    "Foundation; [either version {} of] the License",
    "Foundation; [either version {}, or] (at your option)",
    "[Foundation; version {}]",
)

# Creative Commons condition codes with their spelling variants, and the license versions.
_CC_COMMERCIAL_TERMS = {"": ("",), "-NC": ("NonCommercial", "Non-Commercial")}
_CC_DERIVATIVE_TERMS = {
    "": ("",),
    "-ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "-SA": ("ShareAlike", "Share Alike"),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_grant_templates(*names: str) -> list[str]:
    return [f"[{phrase} {name}]" for phrase, name in product(GRANT_PHRASES, names)]


def _generate_bsd_templates() -> Iterator[tuple[str, list[str]]]:
    common_clauses = _BSD_REDISTRIBUTION + _BSD_DOCUMENTATION
    yield "BSD-2-Clause", [_BSD_REDISTRIBUTION]
    yield "BSD-3-Clause", [common_clauses + _BSD_ENDORSEMENT]
    yield "BSD-4-Clause", [common_clauses + _BSD_ADVERTISING + _BSD_ENDORSEMENT]


def _generate_gnu_templates() -> Iterator[tuple[str, list[str]]]:
    for code, (full_name, versions) in _GNU_LICENSES.items():
        for version, release_date in versions.items():
            license_id = f"{code}-{float(version)}"
            yield license_id, _build_grant_templates(
                license_id, f"{code} v{version}", f"GNU {code} v{version}"
            )
            # LGPL version 2 was published as the "Library" General Public License.
            legacy_name = (
                full_name.replace("Lesser", "Library") if version == "2" else full_name
            )
            for name in sorted({full_name, legacy_name}):
                grant = f"under the terms of the [{name} as published] by the Free Software "
                yield license_id, [
                    grant + phrase.format(version) for phrase in _GNU_VERSION_PHRASES
                ]
                yield license_id, [f"[{name}, Version {version}, {release_date}]"]
                yield license_id, _build_grant_templates(
                    f"{name}, version {version}", f"{name} v{version}"
                )


def _generate_creative_commons_templates() -> Iterator[tuple[str, list[str]]]:
    """Yield Creative Commons templates. These notices appear on their own, so need no grant phrase."""
    for commercial, derivative, version in product(
        _CC_COMMERCIAL_TERMS, _CC_DERIVATIVE_TERMS, _CC_VERSIONS
    ):
        code = f"BY{commercial}{derivative}"
        name = (
            "Attribution"
            if commercial or derivative
            else "Creative Commons Attribution"
        )
        long_forms = (
            " ".join(words)
            for words in product(
                [name],
                _CC_COMMERCIAL_TERMS[commercial],
                _CC_DERIVATIVE_TERMS[derivative],
            )
        )
        short_forms = [
            f"CC {code}",
            f"Creative Commons {code}",
            f"creativecommons.org/licenses/{code}",
        ]
        yield f"CC-{code}-{version}", [
            f"[{label} {version}]" for label in (*short_forms, *long_forms)
        ]


def _build_templates() -> dict[str, list[str]]:
    grant_templates = (
        (license_id, _build_grant_templates(*names))
        for license_id, names in LICENSE_NAMES.items()
    )
    templates = defaultdict(list)
    for license_id, texts in (
        *NOTICES.items(),
        *grant_templates,
        *_generate_bsd_templates(),
        *_generate_gnu_templates(),
        *_generate_creative_commons_templates(),
    ):
        templates[license_id] += texts
    return dict(templates)


TEMPLATES = _build_templates()
