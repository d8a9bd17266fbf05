"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Opening phrases of short licence notices.
_NOTICE_PREFIXES = tuple(
    f"{subject}{verb} under{article}"
    for subject, verb, article in product(
        ("", "this work is ", "this project is ", "this software is ", "text is "),
        ("licensed", "released", "distributed", "available"),
        ("", " a", " the", " the terms of the"),
    )
)

# Licence names as they appear in short notices.
_LICENCE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "Zlib": ("zlib License",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
    ),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
}

# Creative Commons licence terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# The grant paragraph or standard file header of each licence.
_LICENCE_PASSAGES = {
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "LicenseRef-BSD": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Titles at the start of the full licence texts.
_LICENCE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "Artistic-1.0": "The Artistic License. Preamble. The intent of this document",
    "CC0-1.0": "Creative Commons Legal Code. CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1. 1. Definitions",
    "MPL-2.0": "Mozilla Public License, Version 2.0. 1. Definitions",
}

# Required phrases that distinguish a header from other versions and vendor-modified copies.
_NAMES_IN_PASSAGES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, v. 2.0",
}

# Standard file header shared by the GNU licences.
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {family} as published by the Free Software Foundation, either {version} of the License, or (at
    your option) any later version."""


def default_templates() -> Iterator[tuple[str, ...]]:
    """Yield tuples of a licence id, a template text, and the required phrases that identify it."""
    for licence, passage in _LICENCE_PASSAGES.items():
        yield licence, passage, _NAMES_IN_PASSAGES.get(licence, "")
    for licence, title in _LICENCE_TITLES.items():
        yield licence, title, title
    for licence, names in {**_LICENCE_NAMES, **dict(_creative_commons_names())}.items():
        yield licence, f"SPDX-License-Identifier: {licence}", f"Identifier: {licence}"
        for prefix, name in product(_NOTICE_PREFIXES, names):
            yield licence, f"{prefix} {name}", name
        if names[0].startswith("GNU "):
            family, version = names[0].split(", ")
            yield licence, _GNU_HEADER.format(
                family=family, version=version
            ), family, version


def _creative_commons_names() -> Iterator[tuple[str, tuple[str, str]]]:
    for terms, (version, scope) in product(
        _CC_VARIANTS, (("3.0", "Unported"), ("4.0", "International"))
    ):
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        full_name = f"Creative Commons {expanded_terms} {version} {scope} License"
        yield f"CC-{terms}-{version}", (f"CC {terms} {version}", full_name)
