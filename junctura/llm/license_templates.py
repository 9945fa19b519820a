"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. Matching ignores case and punctuation.

    A span must score at least ``min_score``, where 1 requires an exact match. It must also contain each of ``keys``
    as a contiguous phrase. These phrases distinguish the license from others with a similar notice.
    """

    label: str
    text: str
    min_score: float = 1.0
    keys: tuple[str, ...] = ()


# The three most common declarations, counted separately in reports.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# Names and identifiers of public licenses.
LICENSE_NAMES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Attribution-NoDerivatives 4.0"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
)

# SPDX identifiers mapped to labels. Unambiguous ones match anywhere; the rest require the SPDX-License-Identifier tag.
_UNAMBIGUOUS_SPDX_IDS = {
    "AGPL-3.0": "agpl-3",
    "BSL-1.0": "bsl-1",
    "CC-BY-3.0": "cc-by",
    "CDDL-1.0": "cddl",
    "EPL-1.0": "epl-1",
    "EPL-2.0": "epl-2",
    "EUPL-1.2": "eupl",
    "GFDL-1.3": "gfdl",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.0": "lgpl",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "MPL-1.1": "mpl-1",
    "MPL-2.0": "mpl-2",
    "ODbL-1.0": "odbl",
    "OFL-1.1": "ofl",
}
_TAG_REQUIRED_SPDX_IDS = {
    "0BSD": "0bsd",
    "Apache-2.0": "apache-2",
    "Artistic-2.0": "artistic-2",
    "ISC": "isc",
    "MIT": "mit",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}
SPDX_IDENTIFIERS = (
    *(LicenseTemplate(label, name) for name, label in _UNAMBIGUOUS_SPDX_IDS.items()),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {name}")
        for name, label in _TAG_REQUIRED_SPDX_IDS.items()
    ),
)

# Standard notices of public licenses, fuzzy-matched because authors often reword them slightly.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        0.7,
        ("Apache License",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        0.7,
    ),
    *(
        LicenseTemplate(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License",
            0.7,
            (name, f"version {version}"),
        )
        for label, name, version in (
            ("gpl-2", "GNU General", 2),
            ("gpl-3", "GNU General", 3),
            ("agpl-3", "GNU Affero General", 3),
        )
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        0.7,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        0.7,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.7,
        ("Mozilla Public License",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.7,
    ),
)

DEFAULT_TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *SPDX_IDENTIFIERS, *LICENSE_NOTICES)
