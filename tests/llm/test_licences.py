"""Licences in short notices, tags and denials. The texts are made up for these tests."""

from __future__ import annotations

import pytest

from calllists.llm.licences import licences, sentence_identifiers


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Some-exception) OR Apache-2.0 */", ["GPL-2.0-or-later", "Apache-2.0"]),
        ("# SPDX-License-Identifier: EPL-2.0", ["EPL-2.0"]),
        ("It is licensed under the terms of the MIT license.", ["MIT"]),
        ("Licensed under the Apache 2.0 license", ["Apache-2.0"]),
        ("Licensed under the MIT license or the GPL v2 or later.", ["MIT", "GPL-2.0-or-later"]),
        ("MIT License\n\nCopyright (c) 2020 Someone", ["MIT"]),
        ("Available under the GNU GPLv3.", ["GPL-3.0-only"]),
        ("This file must never be licensed under the MIT license.", []),
        ("It isn't released under the MIT License or the Apache License 2.0. All rights reserved.", ["all-rights-reserved"]),
        ("We like the MIT license and the GPL version 3.", []),
        ("The server runs under Apache 2.4.", []),
    ],
)
def test_notices(text, names):
    assert licences(sentence_identifiers(text)[1]) == names


@pytest.mark.parametrize("version", ["2, June 1991", "3, 29 June 2007"])
def test_full_gnu_text_is_one_licence(version):
    number = version[0]
    notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        f" the Free Software Foundation; either version {number} of the License, or (at your option) any later version."
    )
    text = f"""GNU GENERAL PUBLIC LICENSE
    Version {version}

Copyright (C) Free Software Foundation, Inc.

Preamble

Everyone is permitted to copy and distribute verbatim copies of this license document.

How to Apply These Terms to Your New Programs

If you develop a new program, attach the following notices to it.

    {notice}
"""
    assert licences(sentence_identifiers(text)[1]) == [f"GPL-{number}.0-only"]
    assert licences(sentence_identifiers(notice)[1]) == [f"GPL-{number}.0-or-later"]
