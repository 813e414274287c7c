"""Published texts of common licenses and license notices, labeled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text (``wording``) that declares a ``license``."""

    license: str
    wording: str


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(spdx_id, wording.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for wording in (_GNU_HEADER, "under the {name}, version {version}")
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", wording)
        for abbreviation, full_name in _CREATIVE_COMMONS_TERMS.items()
        for wording in (
            f"Licensed under CC {abbreviation} 4.0",
            f"under a Creative Commons {full_name} 4.0 International License",
        )
    ),
)
