"""Text templates used to detect licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license ``label``. A match may have ``tolerance`` edits per word."""

    label: str
    text: str
    tolerance: float = 0.0


NOTICE_TOLERANCE = 0.2

# The most common short references to a license.
BASE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Additional license names, SPDX tags, and the "All rights reserved" statement.
OTHER_PHRASES = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("agpl-3", "SPDX-License-Identifier: AGPL-3.0"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "Apache License 2.0"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("lgpl", "SPDX-License-Identifier: LGPL"),
    Template("mit", "under the terms of the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", "Mozilla Public License, version 2"),
    Template("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {name} as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The grants and standard notices of public licenses, which are often copied with small changes.
_NOTICES = {
    "agpl-3": _GNU_NOTICE.format(name="Affero General Public License", version=3),
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission.""",
    "gpl-2": _GNU_NOTICE.format(name="General Public License", version=2),
    "gpl-3": _GNU_NOTICE.format(name="General Public License", version=3),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "lgpl": _GNU_NOTICE.format(name="Lesser General Public License", version=3),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}
NOTICES = tuple(
    Template(label, text, NOTICE_TOLERANCE) for label, text in _NOTICES.items()
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
