"""Default templates for the license scanner, labeled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. A license may have several templates."""

    license: str
    text: str


# License names as they appear in one-line notices, after "released under" or "licensed under".
_LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSD-4-Clause": ("the BSD 4-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-1.0": ("the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("the terms of the Eclipse Public License 2.0",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": (
        "the Mozilla Public License, version 2.0",
        "the terms of the Mozilla Public License 2.0",
    ),
}
_GNU_FAMILIES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Grant clauses and file headers, taken from the published license texts.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions: The above copyright"
    " notice and this permission notice shall be included in all copies or substantial portions of"
    " the Software."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that the above copyright notice and this permission"
    " notice appear in all copies."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by the organization."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License. You may obtain a copy of the License at"
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"
    " of the MPL was not distributed with this file, You can obtain one at"
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    " as published by the Free Software Foundation, either version {version} of the License"
)
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain. Anyone is free to"
    " copy, modify, publish, use, compile, sell, or distribute this software, either in source code"
    " form or as a compiled binary, for any purpose, commercial or non-commercial, and by any"
    " means."
)


def standard_templates() -> list[LicenseTemplate]:
    """Build the default license templates.

    Covers grants, headers, one-line notices and SPDX tags for common licenses, as well as
    all-rights-reserved and public domain notices.
    """
    aliases_by_id = dict(_LICENSE_NAMES)
    templates = [
        LicenseTemplate("MIT", _MIT_GRANT),
        LicenseTemplate("ISC", _ISC_GRANT),
        LicenseTemplate("BSD-2-Clause", _BSD_GRANT),
        LicenseTemplate("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
        LicenseTemplate(
            "BSD-4-Clause",
            f"{_BSD_GRANT} {_BSD_ADVERTISING_CLAUSE} {_BSD_THIRD_CLAUSE}",
        ),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
        LicenseTemplate("Unlicense", _UNLICENSE_GRANT),
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        LicenseTemplate(
            "LicenseRef-Public-Domain", "is dedicated to the public domain"
        ),
    ]
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            aliases_by_id[spdx_id] = (
                f"the GNU {name}, version {version}",
                f"the GNU {family} v{version}",
                f"{family}v{version}",
            )
            templates.append(
                LicenseTemplate(spdx_id, _GNU_HEADER.format(name=name, version=version))
            )
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in _CC_VERSIONS:
            aliases_by_id[f"CC-{variant}-{version}"] = (
                f"CC {variant} {version}",
                f"a Creative Commons {full_name} {version}",
                f"the Creative Commons {full_name} License {version}",
            )
    for spdx_id, aliases in aliases_by_id.items():
        templates += [LicenseTemplate(spdx_id, f"under {name}") for name in aliases]
        templates.append(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        )
        templates.append(LicenseTemplate(spdx_id, f"License: {spdx_id}"))
    return templates
