"""Public licence notices as they are put into works: the words that a scan looks for."""

#: Words that name a licence. Those with a digit, such as versions, tell licences apart too.
NAME_WORDS = (
    "Apache MIT ISC BSD GNU General Lesser Affero GPL LGPL AGPL Mozilla Eclipse Boost Artistic Zlib Unlicense unencumbered WTFPL PostgreSQL SIL CDDL European "
    "Attribution Attribution-ShareAlike Attribution-NonCommercial Attribution-NoDerivatives Attribution-NonCommercial-ShareAlike "
    "Attribution-NonCommercial-NoDerivatives BY-SA BY-NC BY-ND BY-NC-SA BY-NC-ND"
)

#: Licence, its name in notices, and its versions as notices write them.
_VERSIONED = [
    ("Apache", "Apache License", ["1.0", "1.1", "2.0"]),
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GFDL", "GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
    ("MPL", "Mozilla Public License", ["1.0", "1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("EUPL", "European Union Public Licence", ["1.1", "1.2"]),
    ("CDDL", "Common Development and Distribution License", ["1.0", "1.1"]),
    ("BSL", "Boost Software License", ["1.0"]),
    ("Artistic", "Artistic License", ["1.0", "2.0"]),
    ("OFL", "SIL Open Font License", ["1.0", "1.1"]),
]
_NAMED = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("AGPL", "GNU Affero General Public License"),
    ("Zlib", "zlib License"),
    ("PostgreSQL", "PostgreSQL License"),
    ("Unlicense", "Unlicense"),
    ("WTFPL", "WTFPL"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_OPENINGS = "Licensed under", "Released under", "Distributed under", "This work is licensed under", "Available under the terms of", "Distributed under the terms of"


def _short_notices() -> list[tuple[str, str]]:
    """The usual one-line notices of each licence and version."""
    named = [(license_id, f"the {name}") for license_id, name in _NAMED]
    for family, name, versions in _VERSIONED:
        for version in versions:
            license_id = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            forms = f"{name}, Version {version}", f"{name} {version}", f"{name} v{version}", f"{family} {version}", f"{family} v{version}", f"{family}v{version}"
            named += [(license_id, f"the {form}") for form in forms]
    named.append(("Apache-2.0", "the Apache 2.0 License"))
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        for kind, name in _CREATIVE_COMMONS.items():
            license_id, port = f"CC-{kind}-{version}", {"3.0": " Unported", "4.0": " International"}.get(version, " Generic")
            named += [(license_id, f"CC {kind} {version}"), (license_id, f"a Creative Commons {name} {version}{port} License")]
    named.append(("CC0-1.0", "CC0 1.0"))
    tags = {(license_id, f"SPDX-License-Identifier: {license_id}{end}") for license_id, _ in named for end in (("", "-only", "-or-later") if "GPL-" in license_id else ("",))}
    short = {(license_id, f"{opening} {license_id}") for license_id, _ in named for opening in ("License:", "Licensed under", "Released under")}
    return [(license_id, f"{opening} {name}.") for license_id, name in named for opening in _OPENINGS] + sorted(tags | short)


NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

#: Headers of source files that name a version.
NOTICES += [
    (
        license_id,
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation{version}",
    )
    for family, work, name, versions in (
        ("GPL", "program", "General Public License", ("2", "3")),
        ("LGPL", "library", "Lesser General Public License", ("2.1", "3")),
        ("AGPL", "program", "Affero General Public License", ("3",)),
    )
    for license_id, version in [
        (family, "."),
        *((f"{family}-{v if '.' in v else v + '.0'}", f", either version {v} of the License, or (at your option) any later version.") for v in versions),
    ]
    if (license_id, version) != ("GPL", ".")
]
NOTICES += [
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
]
NOTICES += [notice for notice in _short_notices() if notice not in NOTICES]
