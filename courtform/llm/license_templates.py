"""Text templates for common licence notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice and its label. Verbatim templates must match word for word; others must match most words."""

    label: str
    text: str
    verbatim: bool = False


# Phrases that explicitly name a licence.
PHRASES = (
    LicenseTemplate("mit", "under the MIT license", verbatim=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
)

_GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
)
_GNU_NOTICES = (
    "{name}, version {version}",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the"
    " Free Software Foundation, either version {version} of the License",
)
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "CC {code} 4.0",
    "Creative Commons {terms} 4.0 International",
)

# The standard short notices, and the opening words of the licences that are usually quoted in full.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License",
    ),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    *(
        LicenseTemplate(
            spdx_id.lower().removesuffix(".0"), f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id in (
            "GPL-2.0",
            "GPL-3.0",
            "LGPL-2.1",
            "LGPL-3.0",
            "AGPL-3.0",
            "MPL-2.0",
        )
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        LicenseTemplate(label, notice.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"cc-{code}", notice.format(code=code, terms=terms))
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
)

TEMPLATES = PHRASES + NOTICES
