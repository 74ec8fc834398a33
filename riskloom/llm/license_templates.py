"""Default license notice templates, used unless the caller provides their own."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. Templates with the same ``wording`` differ by a few words and are retrieved together.

    ``names`` are the phrases in the text that identify the license and version. A match must contain all, in order.
    """

    license: str
    wording: str
    text: str
    names: tuple[str, ...] = ()


def _build_templates(
    license: str, notices: dict[str, str], **fields: str
) -> list[LicenseTemplate]:
    """Build one template per wording. Phrases enclosed in ``|`` in a notice become the template's ``names``."""
    parts = {
        wording: notice.format(**fields).split("|")
        for wording, notice in notices.items()
    }
    return [
        LicenseTemplate(license, wording, "".join(text), tuple(text[1::2]))
        for wording, text in parts.items()
    ]


# License families with their SPDX identifiers, titles and published versions. The notices cover common one-line
# statements as well as the headers and URLs that the licenses themselves recommend.
_GNU_LICENSES = [
    (
        f"{family}-{float(version)}",
        {"family": family, "title": title, "version": version},
    )
    for family, title, versions in [
        ("GPL", "General Public", ["1", "2", "3"]),
        ("LGPL", "Library General Public", ["2"]),
        ("LGPL", "Lesser General Public", ["2", "2.1", "3"]),
        ("AGPL", "Affero General Public", ["3"]),
        ("GFDL", "Free Documentation", ["1.1", "1.2", "1.3"]),
    ]
    for version in versions
]
_GNU_NOTICES = {
    "gnu line": "under the |GNU {title} License, version {version}|",
    "gnu title": "|GNU {title} License v{version}|",
    "gnu initials": "under the |{family}v{version}|",
    "gnu header": (
        "is free software: you can redistribute it and/or modify it under the terms of the |GNU {title} License| "
        "as published by the Free Software Foundation, either |version {version}| of the License"
    ),
}
_CC_LICENSES = [
    (
        f"CC-{abbreviation}-{version}",
        {"short": abbreviation, "terms": terms, "version": version},
    )
    for abbreviation, terms in [
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-SA", "Attribution-Share Alike"),
        ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-ND", "Attribution-NoDerivs"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-SA", "Attribution-NonCommercial-Share Alike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
    ]
    for version in ["1.0", "2.0", "2.5", "3.0", "4.0"]
]
_CC_NOTICES = {
    "commons line": "|CC {short} {version}|",
    "commons title": "|Creative Commons {terms} {version}|",
    "commons address": "|creativecommons.org/licenses/{short}/{version}|",
}
_LICENSE_TITLES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSD", "BSD License"),
    *(
        (f"BSD-{n}-Clause", title)
        for n in "234"
        for title in (f"BSD {n}-Clause License", f"{n}-Clause BSD License")
    ),
    *(
        (f"{family}-{version}", title)
        for family, name, versions in [
            ("Apache", "Apache", ["1.0", "1.1", "2.0"]),
            ("Artistic", "Artistic", ["1.0", "2.0"]),
            ("BSL", "Boost Software", ["1.0"]),
            ("EPL", "Eclipse Public", ["1.0", "2.0"]),
            ("MPL", "Mozilla Public", ["1.0", "1.1", "2.0"]),
        ]
        for version in versions
        for title in (
            f"{name} License, Version {version}",
            f"{name} License {version}",
            f"{name} {version} License",
        )
    ),
]
_SPDX_IDENTIFIERS = sorted(
    {
        name
        for name, _ in [*_GNU_LICENSES, *_CC_LICENSES, *_LICENSE_TITLES]
        if name != "BSD"
    }
    | {
        "0BSD",
        "BSD-2-Clause-Patent",
        "BSD-3-Clause-Clear",
        "CC0-1.0",
        "CDDL-1.0",
        "EUPL-1.2",
        "MIT-0",
        "Unlicense",
    }
)
_OTHER_NOTICES = {
    "All-Rights-Reserved": {"reserved line": "All rights reserved."},
    "BSD": {
        "bsd header": "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    },
    "CC0-1.0": {
        "commons zero line": "CC0 1.0 Universal",
        "commons address": "|creativecommons.org/publicdomain/zero/1.0|",
    },
    "ISC": {
        "isc header": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    },
    "MIT": {
        "mit header": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without restriction'
    },
    "MPL-2.0": {
        "mpl header": "This Source Code Form is subject to the terms of the |Mozilla Public License, v. 2.0|."
    },
    "Unlicense": {
        "unlicense header": "This is free and unencumbered software released into the public domain."
    },
}
_FAMILIES = [
    *(_build_templates(name, _GNU_NOTICES, **fields) for name, fields in _GNU_LICENSES),
    *(_build_templates(name, _CC_NOTICES, **fields) for name, fields in _CC_LICENSES),
    *(
        _build_templates(name, {"title line": "under the |{title}|"}, title=title)
        for name, title in _LICENSE_TITLES
    ),
    *(
        _build_templates(
            name, {"spdx tag": "|SPDX-License-Identifier: {name}|"}, name=name
        )
        for name in _SPDX_IDENTIFIERS
    ),
    *(_build_templates(name, notices) for name, notices in _OTHER_NOTICES.items()),
]

TEMPLATES = tuple(
    dict.fromkeys(template for family in _FAMILIES for template in family)
)
