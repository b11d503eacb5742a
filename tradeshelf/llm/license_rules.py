"""Known sentences from licence texts and notices, and the rules that map sentence sequences to licences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A licence and the sentence identifiers that must appear, in order, for it to match."""

    license: str
    sentences: Sequence[str]


@dataclass(frozen=True)
class LicenseCatalogue:
    """Sentence variants by identifier, matching rules, and licences by family (most restrictive family first)."""

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[LicenseRule]
    families: Mapping[str, Sequence[str]]


def _versioned_aliases(version: str, *names: str) -> list[str]:
    titles = [
        f"{name} {number}"
        for name in names
        for number in sorted({version, version.removesuffix(".0")})
    ]
    return titles + [f"{title} License" for title in titles if "License" not in title]


def _gnu_aliases(version: str, abbreviation: str, title: str) -> list[str]:
    names = _versioned_aliases(
        version, abbreviation, f"GNU {abbreviation}", f"GNU {title}"
    )
    return [
        f"{name}{suffix}" for name in names for suffix in ("", " only", " or later")
    ]


# Creative Commons licence elements, and the combinations and versions in use.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _cc_aliases(kind: str, version: str) -> list[str]:
    title = (
        f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, kind.split('-')))} {version}"
    )
    names = [
        f"CC {kind} {version}",
        title,
        f"{title} International",
        f"{title} Unported",
    ]
    return [f"{name}{suffix}" for name in names for suffix in ("", " License")]


def _cc_spdx_ids(*kinds: str) -> list[str]:
    return [f"CC-{kind}-{version}" for kind in kinds for version in _CC_VERSIONS]


# Common aliases for each SPDX identifier.
_LICENSE_ALIASES = {
    "MIT": ["MIT", "MIT License"],
    "ISC": ["ISC", "ISC License"],
    "Apache-2.0": _versioned_aliases("2.0", "Apache", "Apache License"),
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "MPL-2.0": _versioned_aliases("2.0", "MPL", "Mozilla Public License"),
    "GPL-2.0": _gnu_aliases("2.0", "GPL", "General Public License"),
    "GPL-3.0": _gnu_aliases("3.0", "GPL", "General Public License"),
    "LGPL-2.1": _gnu_aliases("2.1", "LGPL", "Lesser General Public License"),
    "LGPL-3.0": _gnu_aliases("3.0", "LGPL", "Lesser General Public License"),
    "AGPL-3.0": _gnu_aliases("3.0", "AGPL", "Affero General Public License"),
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
    **{
        f"CC-{kind}-{version}": _cc_aliases(kind, version)
        for kind in _CC_KINDS
        for version in _CC_VERSIONS
    },
}

# The title and version used in each GNU licence's standard notice.
_GNU_NOTICES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Sentences taken from licence texts and standard notices.
_CLAUSES = {
    "rights-reserved": ["All rights reserved."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:"
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software."
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee"
        " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        for conjunction in ("and", "and/or")
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission."
    ],
    "apache-grant": ['Licensed under the Apache License, Version 2.0 (the "License");'],
    "apache-compliance": [
        "You may not use this file except in compliance with the License."
    ],
    "mpl-grant": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "gnu-free": [
        f"This {work} is free software:" for work in ("program", "library", "file")
    ],
    **{
        f"gnu-grant:{spdx}": [
            f"You can redistribute it and/or modify it under the terms of the GNU {title} Public License as published"
            f" by the Free Software Foundation, either version {version} of the License, or (at your option) any later"
            " version."
        ]
        for spdx, (title, version) in _GNU_NOTICES.items()
    },
    "unlicense-dedication": [
        "This is free and unencumbered software released into the public domain."
    ],
}

STANDARD_CATALOGUE = LicenseCatalogue(
    sentences={
        **_CLAUSES,
        **{
            f"statement:{spdx}": [
                f"Licensed under {name}." for name in (spdx, *aliases)
            ]
            for spdx, aliases in _LICENSE_ALIASES.items()
        },
    },
    # Order matters: a rule consumes the sentences it matches, so it must precede rules that match a subset of them.
    rules=[
        LicenseRule(
            "BSD-3-Clause",
            [
                "rights-reserved",
                "bsd-grant",
                "bsd-source",
                "bsd-binary",
                "bsd-endorsement",
            ],
        ),
        LicenseRule(
            "BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]
        ),
        LicenseRule(
            "BSD-2-Clause", ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"]
        ),
        LicenseRule("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
        LicenseRule("MIT", ["rights-reserved", "mit-grant", "mit-notice"]),
        LicenseRule("MIT", ["mit-grant", "mit-notice"]),
        LicenseRule(
            "Apache-2.0", ["rights-reserved", "apache-grant", "apache-compliance"]
        ),
        LicenseRule("Apache-2.0", ["apache-grant"]),
        LicenseRule("ISC", ["isc-grant"]),
        LicenseRule("MPL-2.0", ["mpl-grant"]),
        LicenseRule("Unlicense", ["unlicense-dedication"]),
        *(
            LicenseRule(spdx, ["gnu-free", f"gnu-grant:{spdx}"])
            for spdx in _GNU_NOTICES
        ),
        *(LicenseRule(spdx, [f"statement:{spdx}"]) for spdx in _LICENSE_ALIASES),
        LicenseRule("All-Rights-Reserved", ["rights-reserved"]),
    ],
    families={
        "proprietary": ["All-Rights-Reserved"],
        "restricted": _cc_spdx_ids("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND"),
        "copyleft": [*_GNU_NOTICES, "MPL-2.0", *_cc_spdx_ids("BY-SA")],
        "permissive": [
            "Apache-2.0",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "MIT",
            "ISC",
            *_cc_spdx_ids("BY"),
        ],
        "public-domain": ["CC0-1.0", "Unlicense"],
    },
)
