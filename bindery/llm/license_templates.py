"""Markup templates for common license texts and license notices."""

from __future__ import annotations

from dataclasses import dataclass

# Confidence that the license applies to the text, by type of match.
MENTION, GRANT, FULL_WORDING = 0.4, 0.8, 1.0


@dataclass(frozen=True)
class LicenseTemplate:
    """A labelled license pattern. See :mod:`bindery.llm.automaton` for the ``markup`` syntax."""

    label: str
    evidence: float
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _version(major: int, minor: int = 0) -> str:
    minor_markup = str(minor) if minor else _optional("0")
    return f"<<var;name=version;match=version {major}|v {major}|v{major}|{major}>> {minor_markup}"


_LICENSE = "<<var;name=license;match=license|licence>>"
_COPYRIGHT = _optional("Copyright <<var;name=holder;words=1-24>>")
_HOLDER = "<<var;name=holder;words=1-12>>"
_BULLET = "<<var;name=bullet;words=0-1>>"
_GRANT_PREFIX = f"""{_optional("This <<var;name=work;words=1-3>> is")}
    <<var;name=verb;match=licensed|licenced|released|distributed|published|available>> under
    {_optional("the terms of")} {_optional("<<var;name=article;match=the|a>>")}"""

MENTION_TEMPLATES = (
    LicenseTemplate("gpl", MENTION, "GNU General Public License"),
    LicenseTemplate("apache", MENTION, "Apache License"),
    LicenseTemplate("cc-by", MENTION, "CC BY"),
    LicenseTemplate("mit", MENTION, "MIT License"),
)

# Abbreviated and full names of the Creative Commons license elements.
_CREATIVE_COMMONS_ELEMENTS = {
    "by": "CC BY|Creative Commons Attribution",
    "nc": "NC|NonCommercial|Non Commercial",
    "nd": "ND|NoDerivatives|NoDerivs|No Derivatives",
    "sa": "SA|ShareAlike|Share Alike",
}


def _creative_commons_markup(elements: str) -> str:
    return " ".join(
        f"<<var;name={element};match={_CREATIVE_COMMONS_ELEMENTS[element]}>>"
        for element in elements.split("-")
    )


# License names as they appear in notices, keyed by lowercase SPDX identifier.
_LICENSE_NAMES = {
    "agpl-3.0": f"GNU Affero General Public {_LICENSE} {_version(3)}",
    "apache-2.0": f"Apache {_optional(_LICENSE)} {_version(2)}",
    "cc0-1.0": f"CC0 {_optional(_version(1))}",
    "gpl-2.0": f"GNU General Public {_LICENSE} {_version(2)}",
    "gpl-3.0": f"GNU General Public {_LICENSE} {_version(3)}",
    "lgpl-2.1": f"GNU Lesser General Public {_LICENSE} {_version(2, 1)}",
    "lgpl-3.0": f"GNU Lesser General Public {_LICENSE} {_version(3)}",
    "mit": f"MIT {_LICENSE}",
    "mpl-2.0": f"Mozilla Public {_LICENSE} {_version(2)}",
} | {
    f"cc-{elements}-{major}.0": f"{_creative_commons_markup(elements)} {_version(major)}"
    for elements in ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
    for major in (3, 4)
}

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy
    of this software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice {_optional("(including the next paragraph)")} shall
    be included in all copies or substantial portions of the Software. The Software is provided
    "as is", without warranty of any kind, express or implied, including but not limited to the
    warranties of merchantability, fitness for a particular purpose and
    <<var;name=spelling;match=noninfringement|non-infringement>>. In no event shall {_HOLDER} be
    liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the Software or the use or other dealings
    in the Software."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and {_optional("/or")} distribute this
    software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies. The software is provided
    "as is" and {_HOLDER} disclaims all warranties with regard to this software including all
    implied warranties of merchantability and fitness. In no event shall {_HOLDER} be liable for
    any special, direct, indirect, or consequential damages or any damages whatsoever resulting
    from loss of use, data or profits, whether in an action of contract, negligence or other
    tortious action, arising out of or in connection with the use or performance of this
    software."""

_NO_ENDORSEMENT = f"""{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior
    written permission."""


def _bsd_markup(extra_conditions: str) -> str:
    return f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: {_BULLET}
        Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. {_BULLET} Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer
        in the documentation and/or other materials provided with the distribution.
        {extra_conditions} This software is provided by {_HOLDER} "as is" and any express or implied
        warranties, including, but not limited to, the implied warranties of merchantability and
        fitness for a particular purpose are disclaimed. In no event shall {_HOLDER} be liable for
        any direct, indirect, incidental, special, exemplary, or consequential damages (including,
        but not limited to, procurement of substitute goods or services; loss of use, data, or
        profits; or business interruption) however caused and on any theory of liability, whether
        in contract, strict liability, or tort (including negligence or otherwise) arising in any
        way out of the use of this software, even if advised of the possibility of such damage."""


def _gnu_header(major: int) -> str:
    return f"""is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, {_optional("either")}
        version {major} {_optional("of the License")}
        {_optional("or (at your option) any later version")}"""


TEMPLATES = (
    *MENTION_TEMPLATES,
    *(
        LicenseTemplate(label, GRANT, f"{_GRANT_PREFIX} {name}")
        for label, name in _LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(label, GRANT, f"SPDX-License-Identifier: {label}")
        for label in (
            *_LICENSE_NAMES,
            "bsd-2-clause",
            "bsd-3-clause",
            "isc",
            "unlicense",
        )
    ),
    LicenseTemplate("all-rights-reserved", GRANT, f"{_COPYRIGHT} All rights reserved"),
    LicenseTemplate(
        "mpl-2.0",
        GRANT,
        f"This Source Code Form is subject to the terms of the {_LICENSE_NAMES['mpl-2.0']}",
    ),
    LicenseTemplate(
        "unlicense",
        GRANT,
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("bsd-2-clause", FULL_WORDING, _bsd_markup("")),
    LicenseTemplate("bsd-3-clause", FULL_WORDING, _bsd_markup(_NO_ENDORSEMENT)),
    LicenseTemplate("gpl-2.0", FULL_WORDING, _gnu_header(2)),
    LicenseTemplate("gpl-3.0", FULL_WORDING, _gnu_header(3)),
    LicenseTemplate("isc", FULL_WORDING, _ISC),
    LicenseTemplate("mit", FULL_WORDING, _MIT),
)
