"""Templates for detecting licence notices in text."""

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """A notice pattern and the ``label`` assigned to texts that match it.

    Phrases in square brackets are required, and the first one determines the position of the match. Other words
    may differ or be missing, as long as enough of the rare ones match. Matching ignores case and punctuation.
    """

    label: str
    wording: str


# Three generic phrases that indicate licence terms regardless of context.
BASE_NOTICES = (
    NoticeTemplate("cc-by", "[CC BY]"),
    NoticeTemplate("gpl", "[General Public License]"),
    NoticeTemplate("reserved", "[All rights reserved]"),
)

# Names of well-known public licences and excerpts from their standard texts and notices, by short identifier.
LICENCE_NOTICES = (
    NoticeTemplate("agpl", "[Affero General Public License]"),
    NoticeTemplate("apache-2.0", "[Apache License, Version 2.0]"),
    NoticeTemplate("apache-2.0", "[Apache License 2.0]"),
    NoticeTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    NoticeTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided"
        " that the following conditions are met",
    ),
    NoticeTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    NoticeTemplate("bsl-1.0", "[Boost Software License]"),
    NoticeTemplate("cc-by", "[Creative Commons Attribution]"),
    NoticeTemplate("cc-by-nc", "[CC BY-NC]"),
    NoticeTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    NoticeTemplate("cc-by-nc-nd", "[CC BY-NC-ND]"),
    NoticeTemplate(
        "cc-by-nc-nd", "[Creative Commons Attribution-NonCommercial-NoDerivatives]"
    ),
    NoticeTemplate("cc-by-nc-sa", "[CC BY-NC-SA]"),
    NoticeTemplate(
        "cc-by-nc-sa", "[Creative Commons Attribution-NonCommercial-ShareAlike]"
    ),
    NoticeTemplate("cc-by-nd", "[CC BY-ND]"),
    NoticeTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    NoticeTemplate("cc-by-sa", "[CC BY-SA]"),
    NoticeTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    NoticeTemplate("cc0-1.0", "[CC0 1.0]"),
    NoticeTemplate("epl", "[Eclipse Public License]"),
    NoticeTemplate("gfdl", "[GNU Free Documentation License]"),
    NoticeTemplate("gpl-2.0", "[GNU General Public License, version 2]"),
    NoticeTemplate(
        "gpl-2.0",
        "redistribute it and/or modify it under the terms of the [GNU General Public License] as published by the"
        " Free Software Foundation; either [version 2] of the License",
    ),
    NoticeTemplate("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    NoticeTemplate("gpl-3.0", "[GNU General Public License, version 3]"),
    NoticeTemplate(
        "gpl-3.0",
        "redistribute it and/or modify it under the terms of the [GNU General Public License] as published by the"
        " Free Software Foundation, either [version 3] of the License",
    ),
    NoticeTemplate("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    NoticeTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted",
    ),
    NoticeTemplate("lgpl", "[Lesser General Public License]"),
    NoticeTemplate("lgpl", "[Library General Public License]"),
    NoticeTemplate("mit", "[MIT License]"),
    NoticeTemplate(
        "mit",
        "Permission is hereby granted, [free of charge, to any person] obtaining a copy of this software and"
        " associated documentation files (the Software), [to deal in the] Software without restriction",
    ),
    NoticeTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    NoticeTemplate("mpl", "[Mozilla Public License]"),
    NoticeTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    NoticeTemplate(
        "zlib",
        "Permission is [granted to anyone to use this software] for any purpose, including commercial applications,"
        " and to alter it and [redistribute it freely]",
    ),
)
