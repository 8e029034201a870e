"""Wording of common licences and licence notices, as templates for :mod:`smogline.llm.licenses`.

``[words]`` may be left out, and ``{n}`` stands for up to ``n`` words of any kind, such as a holder's
name. All other words are mandatory. Case and punctuation don't count.
"""

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice [(including the next paragraph)] shall be included in all copies or substantial
portions of the Software. The Software is provided "as is", without warranty of any kind, express
or implied, including but not limited to the warranties of merchantability, fitness for a
particular purpose and noninfringement. In no event shall {12} be liable for any claim, damages or
other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software.
"""

ISC_TEXT = """
Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: [1.] Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. [2.] Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES_CLAUSE = """
[3.] Neither the name of {12} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

ZLIB_START = """
This software is provided 'as-is', without any express or implied warranty. In no event will {12} be
held liable for any damages arising from the use of this software. Permission is granted to anyone
to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions
"""

#: Label of each template.
TEMPLATES = {
    MIT_TEXT: "mit",
    "SPDX-License-Identifier: MIT": "mit",
    ISC_TEXT: "isc",
    "under the [terms of the] ISC License": "isc",
    BSD_START + "This software is provided by": "bsd-2-clause",
    BSD_START + BSD_NAMES_CLAUSE: "bsd-3-clause",
    "under the [terms of the] BSD [3 Clause] License": "bsd-3-clause",
    ZLIB_START: "zlib",
    "under the Apache License 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "GNU General Public License [as published by the Free Software Foundation] [either] version 2": "gpl-2",
    "GNU General Public License [as published by the Free Software Foundation] [either] version 3": "gpl-3",
    "GNU Lesser General Public License [as published by the Free Software Foundation] [either] version {1}": "lgpl",
    "GNU Affero General Public License [as published by the Free Software Foundation] [either] version 3": "agpl-3",
    "terms of the Mozilla Public License [v.] [version] 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "under [a] [the] Creative Commons Attribution [4.0] International": "cc-by",
    "under [a] [the] Creative Commons Attribution 4.0": "cc-by",
    "under CC BY 4.0": "cc-by",
    "under [a] [the] Creative Commons Attribution ShareAlike": "cc-by-sa",
    "under CC BY-SA": "cc-by-sa",
    "under [a] [the] Creative Commons Attribution NonCommercial": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}
