"""Text templates for detecting common licences."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice or excerpt that identifies a ``license`` (its SPDX identifier, if it has one) and its ``category``.

    If ``versioned`` is true, the text ends with the version number, which must match exactly.
    """

    license: str
    category: str
    text: str
    versioned: bool = False


def _make_templates(
    license_id: str, category: str, *texts: str
) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate(license_id, category, text, text[-1].isdigit())
        for text in texts
    )


def _make_spdx_templates(
    license_id: str, category: str, *texts: str
) -> tuple[LicenseTemplate, ...]:
    return _make_templates(
        license_id, category, f"SPDX-License-Identifier: {license_id}", *texts
    )


def _make_gnu_templates(
    code: str, name: str, *versions: str
) -> Iterator[LicenseTemplate]:
    for version in versions:
        yield from _make_spdx_templates(
            f"{code}-{version}" if "." in version else f"{code}-{version}.0",
            "copyleft",
            f"licensed under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
        )


def _make_creative_commons_templates(
    code: str, name: str, category: str
) -> Iterator[LicenseTemplate]:
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        texts = (f"CC {code} {version}", f"Creative Commons {name} {version}")
        yield from _make_templates(f"CC-{code}-{version}", category, *texts)


# "All rights reserved" grants no rights, but also appears in the copyright line of many open-source licences.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"
# Common one-line notices and the opening passages of the official licence texts.
TEMPLATES = (
    *_make_spdx_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *_make_spdx_templates(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
    ),
    *_make_templates(
        "BSD",
        "permissive",
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    *_make_spdx_templates("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    *_make_spdx_templates("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    *_make_spdx_templates(
        "BSL-1.0",
        "permissive",
        "Distributed under the Boost Software License, Version 1.0",
    ),
    *_make_spdx_templates("Zlib", "permissive"),
    *_make_spdx_templates(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear",
    ),
    *_make_gnu_templates("GPL", "GNU General Public License", "1", "2", "3"),
    *_make_gnu_templates("LGPL", "GNU Library General Public License", "2"),
    *_make_gnu_templates("LGPL", "GNU Lesser General Public License", "2.1", "3"),
    *_make_gnu_templates("AGPL", "GNU Affero General Public License", "3"),
    *_make_spdx_templates(
        "EPL-2.0", "copyleft", "under the terms of the Eclipse Public License 2.0"
    ),
    *_make_spdx_templates(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *_make_creative_commons_templates("BY", "Attribution", "permissive"),
    *_make_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_make_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    *_make_spdx_templates("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    *_make_spdx_templates(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    *_make_templates(ALL_RIGHTS_RESERVED, "restricted", "All rights reserved"),
)
# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted")
