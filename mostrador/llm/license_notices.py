"""Names and standard text of public licenses, used to train the license classifier and confirm its predictions."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family's SPDX identifiers, the names used for it in notices, and excerpts from its standard text."""

    identifiers: tuple[str, ...]
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = [
        name
        for code, title in variants
        for name in (
            f"CC {code}",
            f"CC {code} 3.0",
            f"CC {code} 4.0",
            f"a Creative Commons {title} License",
            f"the Creative Commons {title} 4.0 International License",
        )
    ]
    return LicenseFamily(tuple(f"CC-{code}-4.0" for code, _ in variants), tuple(names))


def _build_gnu_family(code: str, title: str, *versions: str) -> LicenseFamily:
    names = [f"the {code}", f"the GNU {code}", f"the GNU {title} Public License"]
    for version in (version.removesuffix(".0") for version in versions):
        names += [
            f"{code}v{version}",
            f"the GNU {title} Public License, version {version}",
        ]
    passages = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        "Public License as published by the Free Software Foundation.",
        f"You should have received a copy of the GNU {title} Public License along with this program.",
    )
    return LicenseFamily(
        tuple(f"{code}-{version}" for version in versions), tuple(names), passages
    )


LICENSE_FAMILIES = {
    "AGPL": _build_gnu_family("AGPL", "Affero General", "3.0"),
    "Apache": LicenseFamily(
        ("Apache-2.0",),
        (
            "Apache 2.0",
            "the Apache License",
            "the Apache 2.0 License",
            "the Apache License, Version 2.0",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "the BSD License",
            "a BSD-style license",
            "the BSD 2-Clause License",
            "the BSD 3-Clause License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "GPL": _build_gnu_family("GPL", "General", "2.0", "3.0"),
    "LGPL": _build_gnu_family("LGPL", "Lesser General", "2.1", "3.0"),
    "MIT": LicenseFamily(
        ("MIT",),
        ("MIT", "the MIT License", "an MIT-style license", "the Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        ("MPL-2.0",),
        (
            "the MPL",
            "MPL 2.0",
            "the Mozilla Public License",
            "the Mozilla Public License, v. 2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        ("a proprietary license", "a commercial license"),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0-1.0", "Unlicense"),
        ("CC0", "CC0 1.0 Universal", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Common notice phrasings, with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Published under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}; see the LICENSE file for details.",
    "Text is available under {}, unless otherwise noted.",
    "Use of this source code is governed by {}.",
)

# Examples for the unknown class: licenses outside the families above, and prose that shares vocabulary with notices.
OTHER_LICENSES = (
    "the Artistic License 2.0",
    "the Boost Software License",
    "the Eclipse Public License",
    "this license",
)
HARD_NEGATIVES = (
    "A driving license is required under the law.",
    "All seats are reserved, and the rights to the film were sold.",
    "Apache helicopters were released under a new programme.",
    "Apache Spark version 2.0 was released in July.",
    "BSD and GNU tools differ in their options.",
    "Creative people meet on the commons.",
    "Permission to enter is granted free of charge.",
    "Please cc me on the reply by Friday.",
    "The bar is licensed and open to the general public.",
    "The domain is public, the report is confidential.",
    "The Mozilla browser is free software.",
    "They studied at MIT under a well-known professor.",
    "This file is a copy of the source code of the program.",
)
