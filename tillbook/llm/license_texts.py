"""Templates for the text and standard notices of common public licenses.

Labels are lowercase SPDX identifiers, without the ``-only`` and ``-or-later`` suffixes.
"""

from __future__ import annotations


def optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def one_of(*choices: str) -> str:
    return f'<<var;match="{"|".join(choices)}">>'


def replaceable(name: str, max_words: int = 12) -> str:
    return f'<<var;name="{name}";match=".+";words="{max_words}">>'


# Phrases that mention a license family. A mention does not imply the text is licensed under it.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

LICENSE_MARKUP = one_of("license", "licence")
URL_SCHEME_MARKUP = one_of("http", "https")
VERSION_MARKUP = optional(one_of("version", "v"))
GRANT_MARKUP = (
    one_of(
        "licensed",
        "licenced",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
    )
    + f" under {optional('the terms of')} {optional(one_of('the', 'a', 'an'))}"
)

MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {replaceable("holder")} BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

ISC = f"""
Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {replaceable("holder")} {one_of("DISCLAIMS", "DISCLAIM")} ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{replaceable("bullet", 1)} Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
{replaceable("bullet", 1)} Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
{replaceable("bullet", 1)} Neither the name of {replaceable("holder")} nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {replaceable("holder")} "AS IS" AND ANY
{one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""

APACHE_NOTICE = f"""
{one_of("Licensed", "licenses this file to you")} under the Apache License, Version 2.0 (the
"License"); you may not use this {replaceable("work", 3)} except in compliance with the License.
{optional(f"You may obtain a copy of the License at {URL_SCHEME_MARKUP}://www.apache.org/licenses/LICENSE-2.0")}
"""

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""

UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
"""

# GNU licenses as (label, name, version).
GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons license names by abbreviation, and the versions supported for each.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def _gnu_notice(name: str, version: str) -> str:
    return f"""
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, {optional("either")} version {version}
    {optional("of the License")} {optional("or (at your option) any later version")}.
    """


def standard_templates() -> list[tuple[str, str]]:
    """Return (label, markup) pairs. A license may have templates for its text and grant notices."""
    templates = [
        ("mit", MIT),
        ("mit", f"{GRANT_MARKUP} MIT {LICENSE_MARKUP}"),
        ("isc", ISC),
        ("isc", f"{GRANT_MARKUP} ISC {LICENSE_MARKUP}"),
        ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
        ("bsd-2-clause", f"{GRANT_MARKUP} BSD 2-Clause {LICENSE_MARKUP}"),
        ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
        ("bsd-3-clause", f"{GRANT_MARKUP} BSD 3-Clause {LICENSE_MARKUP}"),
        ("apache-2.0", APACHE_NOTICE),
        ("apache-2.0", f"{GRANT_MARKUP} Apache License, {VERSION_MARKUP} 2.0"),
        ("mpl-2.0", MOZILLA_NOTICE),
        ("mpl-2.0", f"{GRANT_MARKUP} Mozilla Public License, {VERSION_MARKUP} 2.0"),
        ("unlicense", UNLICENSE),
        (
            "cc0-1.0",
            f"{GRANT_MARKUP} {optional('Creative Commons')} CC0 {optional('1.0')}",
        ),
    ]
    for label, name, version in GNU_LICENSES:
        templates.append((label, _gnu_notice(name, version)))
        templates.append((label, f"{GRANT_MARKUP} {name}, {VERSION_MARKUP} {version}"))
    for abbrev, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            for title in (f"CC {abbrev}", f"Creative Commons {name}"):
                templates.append(
                    (f"cc-{abbrev}-{version}", f"{GRANT_MARKUP} {title} {version}")
                )
    spdx_tags = [
        (label, f"SPDX-License-Identifier: {label}") for label in dict(templates)
    ]
    return [*templates, *spdx_tags, ("all-rights-reserved", "All rights reserved.")]
