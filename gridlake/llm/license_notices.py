"""Default notices for the licence scanner."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice that identifies a file as licensed under `label`.

    A file must contain all `key_phrases`, while the rest of `text` may vary. The first key phrase
    anchors the match position. If there are no key phrases, the full text is required.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_NOTICES = (
    Notice("mit", "under the MIT License"),
    Notice("apache-2", "Apache License, Version 2"),
    Notice("cc-by-nc", "CC BY-NC"),
)

# Standard short names and SPDX tags of common licences.
SHORT_NOTICES = (
    Notice("agpl-3", "GNU Affero General Public License, version 3"),
    Notice("all-rights-reserved", "All rights reserved"),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "CC0 1.0"),
    Notice("gpl-2", "GNU General Public License, version 2"),
    Notice("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Notice("gpl-3", "GNU General Public License, version 3"),
    Notice("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
)

# Opening text of the standard headers prescribed by each licence.
HEADER_NOTICES = (
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    *(
        Notice(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version.",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

NOTICES = BASE_NOTICES + SHORT_NOTICES + HEADER_NOTICES
