"""Standard notice templates for widely used public licences."""

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """A licence notice template. A match requires all ``key_phrases``, which distinguish it from similar notices."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Licence names that match anywhere in a document, mapped to their labels.
LICENCE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

GNU_LICENCES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {} as published
    by the Free Software Foundation"""
CREATIVE_COMMONS_TERMS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache": "Apache-2.0",
    "gpl": "GPL",
    "lgpl": "LGPL",
    "agpl": "AGPL",
    "mpl": "MPL-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "isc": "ISC",
    "unlicense": "Unlicense",
    "cc0": "CC0-1.0",
}


def _make_named_template(label: str, text_format: str, name: str) -> NoticeTemplate:
    return NoticeTemplate(label, text_format.format(name), (name,))


TEMPLATES = (
    _make_named_template("mit", "Released under the {}", "MIT License"),
    _make_named_template("mit", "Licensed under the {}", "MIT License"),
    NoticeTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    _make_named_template(
        "apache", "Licensed under the {}, Version 2.0", "Apache License"
    ),
    *[
        _make_named_template(label, GNU_NOTICE, name)
        for label, name in GNU_LICENCES.items()
    ],
    *[
        _make_named_template(label, "licensed under the {}", name)
        for label, name in GNU_LICENCES.items()
    ],
    _make_named_template(
        "mpl",
        "This Source Code Form is subject to the terms of the {}, v. 2.0",
        "Mozilla Public License",
    ),
    NoticeTemplate(
        "bsd-2-clause", BSD_TERMS, ("source and binary forms", "are permitted")
    ),
    NoticeTemplate(
        "bsd-3-clause",
        f"{BSD_TERMS} {BSD_THIRD_CLAUSE}",
        ("are permitted", "endorse or promote"),
    ),
    NoticeTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted""",
        ("with or without fee", "is hereby granted"),
    ),
    _make_named_template(
        "unlicense",
        "This is {} released into the public domain",
        "free and unencumbered software",
    ),
    _make_named_template("cc0", "{} Universal", "CC0 1.0"),
    *[
        _make_named_template(label, "Licensed under {}", f"{label} 4.0")
        for label in CREATIVE_COMMONS_TERMS
    ],
    *[
        _make_named_template(label, "Creative Commons {} International", f"{terms} 4.0")
        for label, terms in CREATIVE_COMMONS_TERMS.items()
    ],
    *[
        _make_named_template(label, "SPDX-License-{}", f"Identifier: {name}")
        for label, name in SPDX_IDENTIFIERS.items()
    ],
    _make_named_template("all-rights-reserved", "{}", "All rights reserved"),
)
