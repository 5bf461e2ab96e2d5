"""Standard notice templates for common licences, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version."
)
GNU_WORDINGS = (
    GNU_NOTICE,
    "GNU {name} Public License Version {version}, {date}",
    "This work is licensed under the GNU {name} Public License, version {version}.",
)
GNU_LICENCES = {
    "GPL-1.0": ("program", "General", "1", "February 1989"),
    "GPL-2.0": ("program", "General", "2", "June 1991"),
    "GPL-3.0": ("program", "General", "3", "29 June 2007"),
    "LGPL-2.0": ("library", "Library General", "2", "June 1991"),
    "LGPL-2.1": ("library", "Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("library", "Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("program", "Affero General", "3", "19 November 2007"),
}
# Title lines from the full texts of other licences.
TITLES = {
    "Artistic-1.0": 'The "Artistic License"',
    "Artistic-2.0": "The Artistic License 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CDDL-1.0": "Common Development and Distribution License (CDDL) Version 1.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "PSF-2.0": "Python Software Foundation License Version 2",
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

TEMPLATES = (
    *TITLES.items(),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    ("BSD-2-Clause", BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    *(
        (licence, template.format(work=work, name=name, version=version, date=date))
        for licence, (work, name, version, date) in GNU_LICENCES.items()
        for template in GNU_WORDINGS
    ),
    *(
        (f"CC-{code}-4.0", template)
        for code, name in CREATIVE_COMMONS.items()
        for template in (
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
    ),
)
# The machine-readable SPDX tag for each licence above.
SPDX_TAGS = tuple(
    (licence, f"SPDX-License-Identifier: {licence}") for licence in dict(TEMPLATES)
)
