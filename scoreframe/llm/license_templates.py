"""License names and notice templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. ``exact`` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


# The names of the three most common license families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("gpl", "General Public License", exact=True),
)

# Other license names, SPDX identifiers and boilerplate phrases.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("agpl", "Affero General Public License", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache", exact=True),
    LicenseTemplate("bsd", "BSD License", exact=True),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD", exact=True),
    LicenseTemplate("cc-by", "CC BY 3.0", exact=True),
    LicenseTemplate("cc-by", "CC BY 4.0", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc0", "CC0 1.0", exact=True),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", exact=True),
    LicenseTemplate("lgpl", "Lesser General Public License", exact=True),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", exact=True),
    LicenseTemplate("mpl", "Mozilla Public License", exact=True),
)

# The opening sentences of each standard license notice, as published by the license steward.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
