"""Licences named in long, short and tagged form."""


from tessera.llm.licences import find_licences

NOTICES = {
    "This work is under the Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": ["CC-BY-NC-SA-3.0"],
    "See https://creativecommons.org/licenses/by-nd/4.0/ for details.": ["CC-BY-ND-4.0"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "/* SPDX-License-Identifier: LGPL-2.1+ */": ["LGPL-2.1-or-later"],
    "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "SPDX-License-Identifier: Zlib": ["ZLIB"],
    "The plugin is GPLv3.": ["GPL-3.0"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "under the terms of the GNU Library General Public License, version 2": ["LGPL-2.0"],
    "made available under the Eclipse Public License v2.0": ["EPL-2.0"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "under the GNU General Public License, version 2": ["GPL-2.0"],
    "Their attribution of 4.0 points was wrong.": [],
    "": [],
}


def test_notices_give_their_licence(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert {text: got[i] for i, text in enumerate(NOTICES)} == NOTICES
