"""Common license notices: the licenses' own standard texts, and short forms for every version."""

from __future__ import annotations

from collections.abc import Iterator

#: License family, its name and abbreviations, and its versions.
_VERSIONED = (
    ("GPL", "GNU General Public License", ("GPL", "GNU GPL"), ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("LGPL", "GNU LGPL"), ("2.0", "2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", (), ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("AGPL", "GNU AGPL"), ("3.0",)),
    ("AGPL", "Affero General Public License", (), ("1.0", "3.0")),
    ("GFDL", "GNU Free Documentation License", ("GFDL", "GNU FDL"), ("1.1", "1.2", "1.3")),
    ("Apache", "Apache License", ("Apache", "Apache Software License"), ("1.0", "1.1", "2.0")),
    ("MPL", "Mozilla Public License", ("MPL",), ("1.0", "1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("EPL",), ("1.0", "2.0")),
    ("EUPL", "European Union Public License", ("EUPL",), ("1.0", "1.1", "1.2")),
    ("CDDL", "Common Development and Distribution License", ("CDDL",), ("1.0", "1.1")),
    ("Artistic", "Artistic License", (), ("1.0", "2.0")),
    ("AFL", "Academic Free License", ("AFL",), ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("OSL", "Open Software License", ("OSL",), ("1.0", "1.1", "2.0", "2.1", "3.0")),
    ("BSL", "Boost Software License", (), ("1.0",)),
    ("OFL", "SIL Open Font License", ("OFL",), ("1.0", "1.1")),
    ("ODbL", "Open Database License", ("ODbL",), ("1.0",)),
)
_NAMED = (
    ("MIT", ("MIT License", "MIT", "Expat License")),
    ("MIT-0", ("MIT No Attribution License", "MIT-0")),
    ("ISC", ("ISC License", "ISC")),
    ("BSD", ("BSD License", "BSD")),
    ("0BSD", ("Zero-Clause BSD License", "BSD Zero Clause License", "0BSD")),
    ("BSD-2-Clause", ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License")),
    ("BSD-4-Clause", ("BSD 4-Clause", "4-Clause BSD", "Original BSD License")),
    ("Zlib", ("zlib License", "zlib/libpng License")),
    ("Unlicense", ("Unlicense",)),
    ("WTFPL", ("WTFPL", "Do What The F*ck You Want To Public License")),
    ("CC0-1.0", ("CC0", "Creative Commons Zero", "Creative Commons CC0")),
)
#: Conditions of Creative Commons licenses, and how their names put them.
_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-NC": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike", "Attribution-Non-Commercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-No Derivative Works"),
}
_STANDARD = (
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-1.0", "The contents of this file are subject to the Mozilla Public License Version 1.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("All-Rights-Reserved", "All rights reserved"),
)


#: Licenses that are often offered side by side.
_TOGETHER = (("MIT", "MIT"), ("GPL", "GPL"), ("LGPL", "LGPL"), ("BSD", "BSD"), ("MPL", "MPL"), ("Apache-2.0", "Apache 2.0"), ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPLv3"))


def _numbers(version: str) -> set[str]:
    return {version, version.removesuffix(".0")}


def _names() -> Iterator[tuple[str, str]]:
    """(license id, one way to write its name)."""
    for family, name, short, versions in _VERSIONED:
        yield from ((family, x) for x in (name, *short))
        for version in versions:
            for n in _numbers(version):
                yield f"{family}-{version}", f"version {n} of the {name}"
                for x in (name, *short, *(f"{name} ({s})" for s in short)):
                    yield from ((f"{family}-{version}", f"{x} {put}{n}") for put in ("", "v", "v. ", "version "))
                yield from ((f"{family}-{version}", f"{x}v{n}") for x in short)
    yield from ((name, x) for name, ways in _NAMED for x in ways)
    for conditions, ways in _COMMONS.items():
        for x in (f"CC {conditions}", *(f"Creative Commons {way}" for way in ways)):
            yield f"CC-{conditions}", x
            yield from ((f"CC-{conditions}-{v}", f"{x} {v}") for v in ("1.0", "2.0", "2.5", "3.0", "4.0"))


def common_notices() -> tuple[tuple[str, str], ...]:
    """(license id, text) of each notice; an id without a version stands for a notice that names none."""
    found = dict.fromkeys(_STANDARD)
    for name, way in _names():
        found |= dict.fromkeys((name, f"Licensed under {put}{way}") for put in ("", "the ", "a ", "the terms of the "))
        found |= dict.fromkeys((name, notice) for notice in (f"is {way} licensed", f"License: {way}"))
    for name, (way, *short) in _NAMED:
        found |= dict.fromkeys((name, f"The {way} ({x})") for x in short)
    for one, first in _TOGETHER:
        found |= dict.fromkeys((name, f"licensed under {put}{first} {joint} {second}") for other, second in _TOGETHER if second != first
                               for name in (one, other) for put in ("", "the ") for joint in ("and", "or", "and the", "or the"))
    for family, name, _, versions in _VERSIONED[:5]:
        published = "as published by the Free Software Foundation"
        found[family, f"under the terms of the {name} {published}"] = None
        for version in versions:
            for n in _numbers(version):
                found[f"{family}-{version}", f"This work is licensed under the {name}, version {n}"] = None
                found |= dict.fromkeys((f"{family}-{version}", f"under the terms of the {name} {x}") for x in (
                    f"{published}, either version {n} of the License", f"{published}, version {n}", f"version {n} {published}"))
    for conditions, ways in _COMMONS.items():
        for v, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            found |= dict.fromkeys((f"CC-{conditions}-{v}", f"This work is licensed under a Creative Commons {way} {v} {scope} License") for way in ways)
            found[f"CC-{conditions}-{v}", f"creativecommons.org/licenses/{conditions}/{v}"] = None
    return tuple(found)
